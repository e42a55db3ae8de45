"""Data profiling: summary statistics for tables, returned as DataFrames.

The `describe_*` functions accept arbitrary DataFrames keyed by table name. The `profile_*` and
`approx_*` jobs apply them to the raw tables in `data_dir`.
"""
