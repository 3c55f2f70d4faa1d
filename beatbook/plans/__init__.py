"""Named queries, grouped by topic. Each takes ``(spark, warehouse)`` and returns a DataFrame.

A warehouse is a directory containing the tables in :mod:`beatbook.sources.tables`. Queries that run a
job write its output to a scratch directory; call the job directly to keep the output.

Queries that can be expressed in SQL have an equivalent SQL file alongside them; see :mod:`beatbook.plans.sql`.
"""
