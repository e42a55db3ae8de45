"""Touchline: a football data warehouse on Spark, from landed CSV files to tested gold tables."""

__version__ = "0.1.0"
