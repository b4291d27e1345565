"""Stored tables whose parts are replaced one by one, each as a whole.

A part's rows are written to a new folder, and one small commit record then names
that folder.  Readers follow the latest record of each part, so a run that stops
part-way changes nothing, and running it again leaves one copy.  One run at a time
may write to a table.  Folders that are no longer current stay for the user to remove.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "part string, folder string, number bigint"


def new_folder(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/data/{uuid.uuid4().hex}"


def _records(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(RECORD).parquet(f"{table_dir.rstrip('/')}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD)


def commit(spark: SparkSession, table_dir: str, folders: dict[str, str | None]) -> None:
    """From now on each part consists of what its folder holds, or of nothing (None)."""
    number = (_records(spark, table_dir).agg(F.max("number")).first()[0] or 0) + 1
    (spark.createDataFrame([(part, folder, number) for part, folder in folders.items()], RECORD)
     .coalesce(1).write.mode("append").parquet(f"{table_dir.rstrip('/')}/commits"))


def current_folders(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """The folder of each part that has rows."""
    newest = _records(spark, table_dir).groupBy("part").agg(F.max(F.struct("number", "folder")).alias("r"))
    return {r["part"]: r["r"]["folder"] for r in newest.collect() if r["r"]["folder"] is not None}
