"""Column expressions and array conversions shared by the operators."""
