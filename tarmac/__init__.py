"""tarmac: airline on-time analytics on Apache Spark.

The package turns raw flight-leg records plus airport and carrier reference
lists into one clean flight table, and derives punctuality, cancellation,
disruption-cause and traffic reports, network analyses and arrival-status
classifiers from it.  Every job is a DataFrame plan so Spark's optimizer
chooses the physical strategy.

Layout:
    sources    reading and writing tables (Parquet, delimited text, catalog)
    functions  column expressions shared by the jobs
    operators  DataFrame -> DataFrame building blocks and reports
    plans      end-to-end jobs taking (spark, data_dir)
    streaming  incremental versions of the cleaning and reports
"""

__all__ = ["schemas", "session"]
