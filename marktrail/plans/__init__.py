"""Multi-step plans: loading the history tables, the daily run and backfill."""
