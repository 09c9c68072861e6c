"""ballgrid: distance-based outliers, k-center clustering and frequent items on Spark.

The package is a set of plain functions over DataFrames. ``operators`` holds
the algorithms, ``sources`` turns raw tables into validated inputs,
``functions`` the shared column expressions and parameter checks, ``plans``
the named jobs over a folder of tables and ``streaming`` the Structured
Streaming forms.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
