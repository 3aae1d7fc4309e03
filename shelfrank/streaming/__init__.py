"""Streaming jobs that update tables incrementally as Parquet files arrive in a folder.

Watermarks are not used, because rows can be weeks late and duplicates can arrive arbitrarily far
apart. Unbounded state is stored in the output tables rather than in executor memory.
"""
