"""Ingestion of landing CSV files into raw tables: validation, loads, schema inference, upserts."""
