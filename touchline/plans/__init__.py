"""Jobs that build and maintain the warehouse: full, gated, trial and incremental builds."""
