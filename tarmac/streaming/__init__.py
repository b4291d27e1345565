"""Incremental versions of the cleaning job and of the main reports.

Raw flight files are read as they land in a folder.  Each micro-batch is
cleaned exactly like the batch job; repeated rows are removed across batches
by Spark's stateful de-duplication, with no watermark, so a flight reported
weeks late is still cleaned and counted.  Reports are stateful aggregations
whose complete result is rewritten after every batch.  The checkpoint folder
records progress, so a stopped job resumes without losing or double-counting
rows.
"""
