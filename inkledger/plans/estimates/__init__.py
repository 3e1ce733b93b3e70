"""Approximate queries that use sketches and samples to trade a small, known error for speed."""
