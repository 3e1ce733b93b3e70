"""Input data quality checks: timeliness, validity and cross-table consistency."""
