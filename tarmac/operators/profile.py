"""Data profiling: shapes, column types, missing values and suspicious values.

Every profile is a single aggregate pass over its table; per-column results
are produced by turning one wide aggregate row into one row per column, so
the work is distributed however wide the table is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarmac import schemas
from tarmac.operators.clean import ENRICHED_FLIGHTS_CTE


def table_layout(df: DataFrame, table_name: str, stored: StructType | None = None) -> DataFrame:
    """One row per column: name, 1-based position, Spark type, table rows and columns.

    ``stored`` is the schema of the files where ``df`` is read by another one.
    """
    fields = (stored or df.schema).fields
    rows = F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(i + 1).alias("column_position"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("column_type"))
        for i, f in enumerate(fields)
    ])
    return (df.agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.inline(rows), "row_count", F.lit(len(fields)).alias("column_count")))


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count of a table."""
    return df.agg(F.count(F.lit(1)).alias("row_count"),
                  F.lit(len(df.columns)).alias("column_count"))


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing in floating columns)."""
    def missing(name: str, type_name: str):
        c = F.col(f"`{name}`")
        if type_name in ("double", "float"):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[missing(f.name, f.dataType.simpleString()).alias(f"__n{i}")
                      for i, f in enumerate(df.schema.fields)])
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.col(f"__n{i}").alias("null_count"))
                     for i, f in enumerate(df.schema.fields)])
    return counts.select(F.inline(rows), F.col("__rows").alias("row_count"))


def table_fingerprint(df: DataFrame) -> DataFrame:
    """A one-row multiset fingerprint: row count and exact sums of two row hashes.

    Each row is rendered with its column names (NULL fields omitted, so their
    positions still matter) and hashed twice; the sums are exact decimals, so
    two tables with equal fingerprints hold the same rows with overwhelming
    probability.  One aggregate pass per table, no shuffle of the rows.
    """
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    return df.select(F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("h1").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.col("h2").cast("decimal(38,0)")).alias("h2"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column (NULL is one value)."""
    return df.select(column).distinct()


def column_min(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Smallest non-NULL value of a column, one row."""
    return df.agg(F.min(column).alias(alias or f"min_{column}"))


def invalid_dates(flights: DataFrame) -> DataFrame:
    """Year/Month/DayofMonth combinations that name no calendar day, with their flights."""
    dates = flights.groupBy("Year", "Month", "DayofMonth").agg(F.count(F.lit(1)).alias("Flights"))
    invalid = (F.col("Year").isNull() | F.col("Month").isNull() | F.col("DayofMonth").isNull()
               | F.expr("try_to_date(format_string('%04d-%02d-%02d', Year, Month, DayofMonth),"
                        " 'yyyy-MM-dd')").isNull())
    return dates.where(invalid)


RAW_MONTH_VALUES_SQL = "SELECT DISTINCT Month FROM raw_flights"
MIN_ARRIVAL_DELAY_SQL = "SELECT min(ArrDelay) AS min_arr_delay FROM raw_flights"
INVALID_FLIGHT_DATES_SQL = """
SELECT Year, Month, DayofMonth, count(*) AS Flights FROM raw_flights
WHERE Year IS NULL OR Month IS NULL OR DayofMonth IS NULL
   OR try_cast(format('{:04d}-{:02d}-{:02d}', Year, Month, DayofMonth) AS DATE) IS NULL
GROUP BY Year, Month, DayofMonth"""
CARRIER_NAMES_IN_USE_SQL = ENRICHED_FLIGHTS_CTE + "SELECT DISTINCT Description FROM enriched"
AIRPORT_CODE_COLLISIONS_SQL = """
SELECT upper(trim(iata, ' ' || chr(9))) AS iata, count(*) AS Entries FROM airports
GROUP BY 1 HAVING count(*) >= 2"""


def _null_profile_sql(source: str, columns: list[str]) -> str:
    parts = [f"SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count,"
             f" CAST(count(*) AS BIGINT) AS row_count FROM {source}" for c in columns]
    return "\nUNION ALL ".join(parts)


def _names(cols):
    return [n for n, _ in cols]


RAW_NULL_PROFILE_SQL = _null_profile_sql(
    "raw_flights", _names(schemas.RAW_FLIGHT_COLUMNS))
ENRICHED_NULL_PROFILE_SQL = ENRICHED_FLIGHTS_CTE + _null_profile_sql(
    "enriched", _names(schemas.ENRICHED_COLUMNS))

RAW_FILE_INSPECTION_SQL = """
WITH cols AS (
  SELECT table_name, CAST(ordinal_position AS INTEGER) AS column_position, column_name,
         CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
              WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END
           AS column_type
  FROM information_schema.columns
  WHERE table_name IN ('raw_flights', 'airports', 'carriers')),
sizes AS (SELECT 'raw_flights' AS table_name, count(*) AS row_count FROM raw_flights
          UNION ALL SELECT 'airports', count(*) FROM airports
          UNION ALL SELECT 'carriers', count(*) FROM carriers),
widths AS (SELECT table_name, CAST(count(*) AS INTEGER) AS column_count FROM cols GROUP BY table_name)
SELECT c.table_name, c.column_position, c.column_name, c.column_type, s.row_count, w.column_count
FROM cols c JOIN sizes s USING (table_name) JOIN widths w USING (table_name)"""
