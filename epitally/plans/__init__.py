"""Job entry points. Each takes ``(spark, data_dir)``, reads Parquet tables and returns a DataFrame.

Jobs only connect tables to the operators, models and study steps in the other packages. Where a
job's output can be expressed in SQL, the matching ``*_sql`` module provides a DuckDB reference
query, written for clarity rather than speed, and the tests compare the job against it.
"""
