"""Maintenance of historical tables: small-file compaction, personal data erasure and the downstream data mart."""
