"""tarmac: turn messy flat accident records into a checked dimensional warehouse on Spark.

The library is a set of DataFrame operators (``tarmac.operators``), column expressions
(``tarmac.functions``), readers and writers (``tarmac.sources``) and composed plans
(``tarmac.plans``) that profile, clean, enrich, split, normalise and star-model a flat table.
The road-accident warehouse is one configuration of them (``tarmac.domain``); ready-made
jobs that read a folder of Parquet tables live in ``tarmac.jobs``.
"""

__version__ = "0.1.0"
