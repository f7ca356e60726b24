"""Job entry points: one function ``f(spark, path)`` per named query.

``path`` is a folder holding the raw tables, one Parquet dataset per table.
Each function reads what it needs (the loaded student-records tables are
validated once per session and reused), runs one job with its default
parameters and returns the job's result DataFrame.  The library modules hold
the parameterised versions.
"""
