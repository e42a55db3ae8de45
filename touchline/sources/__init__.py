"""Data sources: raw tables, landed CSV files and static seed files."""
