"""Reports for analysts: performance, form, league tables, transfers and market values.

Each job reads the raw tables in `data_dir`. Jobs that depend on the performance fact table read it
from the built `warehouse` if one is given, and otherwise compute it on the fly.
"""
