"""Generic DataFrame transformations that take column names and work on any table partitioned by day.

All of them are designed for skewed keys: they either pre-aggregate rows before the shuffle or
distribute a hot key across many tasks.
"""
