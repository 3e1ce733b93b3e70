"""Scheduled daily and weekly reports, their output tables and backfills, and the nightly job."""
