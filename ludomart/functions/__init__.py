"""Column expressions for lenient parsing and cleaning.

All expressions use built-in Spark functions. Invalid input returns null regardless of ANSI mode,
and results are independent of the session time zone.
"""
