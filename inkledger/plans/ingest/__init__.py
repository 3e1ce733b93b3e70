"""Delivery ingestion and incremental updates of derived tables from new and late-arriving rows."""
