"""Single-step ad hoc queries: extracts, aggregations and comparisons.

They answer follow-up questions about the standard reports, and each is also a minimal working example of one
operator or function.
"""
