"""Builders for scalar and aggregate Spark SQL expression strings.

Each function takes column names or other SQL expressions and returns a SQL expression, so they
can be composed and used in ``spark.sql`` or the DataFrame API (via ``named_columns``). Each
expression is sent to the JVM in a single call, so plans with hundreds of terms build quickly.
"""
