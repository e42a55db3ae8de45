"""The star schema: staging, intermediate and gold models as DataFrame transformations."""
