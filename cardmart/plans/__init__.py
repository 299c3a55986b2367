"""Data mart jobs, organised by subject area.

In each package, ``queries`` exposes the jobs as functions of ``(spark, data_dir)``, and ``sql``
provides independent reference queries for the tests. The other modules operate on any DataFrame,
star schema or warehouse.
"""
