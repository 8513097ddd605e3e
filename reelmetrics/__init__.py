"""reelmetrics: subscription video analytics on Spark DataFrames.

The package loads raw plan, catalog, member, subscription and viewing data,
sets bad rows aside with a reason, and answers questions about conversion,
retention, viewing and revenue with composable DataFrame operators.

Layout:

* ``sources``    readers and writers: raw Parquet tables, CSV, catalog pages
* ``functions``  column expressions: trimming, strict dates, exact rounding
* ``operators``  reusable DataFrame operators: quarantine, keys, months,
                 streaks, global tiles, sketches, graph ranking
* ``plans``      the load pipeline and the analyses built from operators
* ``streaming``  Structured Streaming ingest and incremental merge
* ``jobs``       one runnable function per job, taking (spark, source_dir)
"""

__version__ = "0.1.0"
