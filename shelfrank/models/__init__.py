"""Training, scoring and evaluation of factor models."""
