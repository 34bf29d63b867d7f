"""Sales analytics for point-of-sale tables on Apache Spark.

The package is organised as:

* ``sources``    reading and loading tables (Parquet, raw CSV lines, sale-line tables)
* ``functions``  small column-expression helpers shared by the operators
* ``operators``  lazy ``DataFrame -> DataFrame`` building blocks
* ``plans``      jobs of ``(spark, data_dir) -> DataFrame`` that wire tables to operators
* ``streaming``  Structured Streaming versions of the ingest and counting jobs
"""

__version__ = "0.1.0"
