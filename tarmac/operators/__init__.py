"""DataFrame building blocks: enrichment, cleaning, reports and analyses.

Each operator takes DataFrames and returns a lazy DataFrame, leaving physical
planning to Spark.
"""
