"""Ready-made jobs over a folder of source tables.

Each job is a function ``(spark, folder) -> DataFrame`` that reads ``accident_reports``,
``accident_extract``, ``vehicle_catalog`` and ``country_seed`` (or the order tables) from the
folder and returns its result lazily or from materialised intermediate state.
"""
