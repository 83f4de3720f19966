"""mallscope: shopping-centre analytics on Apache Spark.

The package turns seven raw extracts of a shopping-centre portfolio (malls,
store units, daily store and mall footfall, sustainability scores, store
financials and cross-visits between stores) into cleaned tables, profiles,
mall comparisons, footfall time-series statistics, retail KPIs, co-visit
network measures and tenant-mix reports.

Layout:

* ``mallscope.schemas``   declared names and types of the seven tables
* ``mallscope.sources``   readers (parquet, CSV) and the intermediate layer
* ``mallscope.functions`` column expressions (missing tokens, dates, labels)
* ``mallscope.operators`` DataFrame -> DataFrame building blocks
* ``mallscope.plans``     one function per report, taking ``(spark, root)``
* ``mallscope.streaming`` Structured Streaming ingest jobs
"""

__version__ = "0.1.0"
