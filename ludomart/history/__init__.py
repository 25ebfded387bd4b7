"""History tables: slowly changing dimensions, incremental tables and change logs.

Window functions here run over one row per snapshot, list or minute, so partition sizes are bounded
by the time range covered.
"""
