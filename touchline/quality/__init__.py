"""Data quality: schema contracts, declarative tests, freshness checks and audits."""
