"""A game-store data warehouse on PySpark.

Landed API responses are loaded into raw snapshots and logs (bronze), cleaned and typed tables
(silver) and a star schema (gold). Reports, history tables, streams and models build on these layers.
"""
