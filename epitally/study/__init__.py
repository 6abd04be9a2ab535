"""Analysis of whether county, college and mask statistics predict which states had high deaths.

Functions in this package take the source tables as DataFrames, with the schemas declared in
``epitally.sources.tables``, and return DataFrames. They make no data quality assumptions: any
value may be null, and any row or key may be duplicated.
"""
