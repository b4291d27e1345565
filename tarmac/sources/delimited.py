"""Comma-delimited text: the hand-off format between cleaning and reports.

Writers quote values that hold commas or quotes (doubling embedded quotes,
RFC 4180 style) and keep leading and trailing blanks, so text such as an
airport name with a comma, a code padded with a tab, or 'N/A' survives a round
trip.  Readers bind a declared schema; integer fields pass through a
double-typed parse first, so '12.0' reads as 12 and unparsable text as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

# Writer and reader options shared by every delimited file of the project.
_COMMON = {"sep": ",", "quote": '"', "escape": '"'}
_WRITE = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
          "quoteAll": "false"}
_READ = {**_COMMON, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
         "mode": "PERMISSIVE"}

ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write delimited text; ``mode='errorifexists'`` refuses an existing path."""
    (df.write.mode(mode).options(**_WRITE).option("header", str(header).lower()).csv(path))


def write_large_csv(df: DataFrame, path: str, header: bool = False, compression: str = "gzip") -> None:
    """Replace a folder with the delimited text of a large table, for later jobs to read.

    Text is many times the size of the table, so it is compressed; every reader of this
    module opens it as it is, and ``compression="none"`` leaves it plain.  Gzip works at its
    fastest level, as it otherwise takes longer than making the text.  Files end after
    ``ROWS_PER_FILE`` rows, since one with quoted line breaks is read in one task.
    """
    (df.write.mode("overwrite").options(**_WRITE).option("header", str(header).lower())
     .option("compression", compression).option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def export_query(spark: SparkSession, sql: str, path: str) -> None:
    """Replace a folder with the result of a SQL query, headerless."""
    write_csv(spark.sql(sql), path, header=False, mode="overwrite")


def _as_text(schema: StructType) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in schema.fields])


def _typed(field: StructField, blank_is_null: bool = False) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (IntegerType, LongType)):
        t = field.dataType.simpleString()
        parsed = F.expr(f"coalesce(try_cast(`{field.name}` AS {t}), "
                        f"try_cast(try_cast(`{field.name}` AS double) AS {t}))")
        return parsed.alias(field.name)
    if isinstance(field.dataType, DoubleType):
        return F.expr(f"try_cast(`{field.name}` AS double)").alias(field.name)
    if isinstance(field.dataType, StringType):
        return F.when(c != "", c).alias(field.name) if blank_is_null else c
    return F.expr(f"try_cast(`{field.name}` AS {field.dataType.simpleString()})").alias(field.name)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType,
                   header: bool = False, multi_line: bool = True) -> DataFrame:
    """Read delimited text against a declared schema, position by position.

    Fields are read as text and converted with forgiving casts, so a bad value
    becomes NULL instead of failing the job or the whole row.  ``multi_line``
    keeps quoted line breaks inside values; it reads each file in one task,
    which suits folders of part files written by Spark.
    """
    raw = (spark.read.options(**_READ).option("header", str(header).lower())
           .option("multiLine", str(multi_line).lower())
           .option("enforceSchema", "true").schema(_as_text(schema)).csv(path))
    return raw.select([_typed(f) for f in schema.fields])


def read_csv_header(spark: SparkSession, path: str, schema: StructType | None = None,
                    multi_line: bool = False) -> DataFrame:
    """Read delimited text with a header row.

    With a schema the header names are checked against it; without one, types
    are inferred (an extra pass over the file).  Empty fields and 'NA' are NULL.
    Large single-file deliveries stay splittable unless ``multi_line`` asks for
    quoted line breaks to be kept.
    """
    reader = (spark.read.options(**_READ).option("header", "true").option("nullValue", "NA")
              .option("multiLine", str(multi_line).lower()))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return (reader.option("enforceSchema", "false").schema(_as_text(schema)).csv(path)
            .select([_typed(f, blank_is_null=True) for f in schema.fields]))


def typed_from_text(raw_text: DataFrame, schema: StructType) -> DataFrame:
    """Convert an all-text frame (e.g. a stream of delimited files) to the schema,
    treating empty fields and 'NA' as missing."""
    cleaned = raw_text.select([
        F.when(~F.col(f"`{f.name}`").isin("", "NA"), F.col(f"`{f.name}`")).alias(f.name)
        for f in schema.fields])
    return cleaned.select([_typed(f) for f in schema.fields])


def text_schema(schema: StructType) -> StructType:
    """The all-text version of a schema, used to read delimited text safely."""
    return _as_text(schema)


def read_csv_positional(spark: SparkSession, path: str, names: list[str], multi_line: bool = True) -> DataFrame:
    """Read headerless delimited text, inferring types and naming columns by position.

    The types come from all values, which takes a pass over the file.  ``multi_line``
    works as in ``read_csv_typed``.
    """
    return (spark.read.options(**_READ).option("multiLine", str(multi_line).lower())
            .option("inferSchema", "true").csv(path).toDF(*names))
