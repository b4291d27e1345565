"""Streaming cleaning and reports over raw flight files landing in a folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tarmac import schemas
from tarmac.functions import build_date
from tarmac.operators import reports
from tarmac.operators.clean import clean_flights, delivery_month, finish_clean, prepare_raw
from tarmac.operators.enrich import ENRICHED_NAMES, Dimensions
from tarmac.operators.joins import DEFAULT_BROADCAST_ROWS
from tarmac.session import work_dir
from tarmac.sources.delimited import text_schema, typed_from_text
from tarmac.sources.tables import input_format, read_table


# The file source skips files older than this, measured from the newest file
# it has seen; records may arrive in any order, so no file may be too old.
MAX_FILE_AGE = "365000d"
# Files of one batch at most, so that a long backlog is worked off in steps.
MAX_FILES_PER_BATCH = 1000
# What the cleaning stream stores beside the clean columns: the parts of the date that
# tell rows apart, and the month that divides the table.
STORED_WITH = StructType().add("Year", "integer").add("DayofMonth", "integer").add("delivery", "string")


def _reader(spark: SparkSession, max_files_per_trigger: int | None):
    return (spark.readStream.option("maxFileAge", MAX_FILE_AGE)
            .option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES_PER_BATCH)))


def raw_flight_stream(spark: SparkSession, landing_dir: str, pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw flight rows of files arriving in ``landing_dir``, in any order.

    ``landing_dir`` can hold wildcards; ``pattern`` limits the file names.

    Files are Parquet, or delimited text with a header row when the session
    setting ``tarmac.input.format`` is ``csv``.  Every new file is read
    whatever its modification time, so a delivery of old records after newer
    ones is not skipped.
    """
    fmt = input_format(spark)
    reader = _reader(spark, max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if fmt == "csv":
        text = (reader.schema(text_schema(schemas.RAW_FLIGHTS))
                .options(header="true", quote='"', escape='"').csv(landing_dir))
        return typed_from_text(text, schemas.RAW_FLIGHTS)
    return reader.schema(schemas.RAW_FLIGHTS).parquet(landing_dir)


def clean_stream(raw: DataFrame, airports: DataFrame, carriers: DataFrame) -> DataFrame:
    """Streaming clean flights: the batch cleaning rules applied to a stream.

    De-duplication keeps every distinct raw-side row ever seen in its state
    (no watermark, since late rows must not be dropped); it runs before the
    static dimension joins so the state holds no airport or carrier names.
    """
    dims = Dimensions(airports, carriers, distinct=True)
    distinct_raw = prepare_raw(raw).dropDuplicates()
    return finish_clean(dims.join(distinct_raw).select(ENRICHED_NAMES))


def _dims(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "airports"), read_table(spark, data_dir, "carriers")


def _trigger(writer, every: str | None):
    return writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)


def read_clean_rows(spark: SparkSession, table_dir: str, *more: str) -> DataFrame:
    """The clean table that ``add_clean_rows`` keeps, with ``more`` of its further columns."""
    schema = StructType([*schemas.CLEAN, *STORED_WITH])
    try:
        stored = spark.read.schema(schema).parquet(table_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], schema)
    return stored.select(*schemas.CLEAN_NAMES, *more)


def add_clean_rows(raw: DataFrame, airports: DataFrame, carriers: DataFrame, table_dir: str) -> None:
    """Cleans newly arrived flights and appends the rows that the clean table lacks.

    A repeated flight has the date of the first one, so only stored rows of the same
    dates are read and compared.  The table is divided by month, and each file keeps
    its rows by date, so the scan skips what lies elsewhere.  Nothing is replaced: where
    a run stopped part-way, the next one finds the rows that it wrote and adds the rest.
    """
    spark = raw.sparkSession
    days = raw.select(delivery_month().alias("delivery"), build_date().alias("Date")).distinct().collect()
    if not days:
        return
    more = STORED_WITH.names
    rows = clean_flights(raw, airports, carriers, DEFAULT_BROADCAST_ROWS, F.col("Year"), F.col("DayofMonth"),
                         delivery_month().alias("delivery"))
    stored = (read_clean_rows(spark, table_dir, *more)
              .where(F.col("delivery").isin(sorted({d["delivery"] for d in days})))
              .where(F.col("Date").isNull() | F.col("Date").isin(sorted({d["Date"] for d in days if d["Date"]}))))
    if not stored.isEmpty():
        same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(stored[c]) for c in rows.columns])
        rows = rows.join(stored, same, "left_anti")
    (rows.sortWithinPartitions("delivery", "Date")
     .write.mode("append").partitionBy("delivery").parquet(table_dir))


def start_clean_stream(spark: SparkSession, landing_dir: str, dims_dir: str, table_dir: str,
                       checkpoint_dir: str, pattern: str | None = None,
                       max_files_per_trigger: int | None = None,
                       every: str | None = None) -> StreamingQuery:
    """Start cleaning arriving files into ``table_dir``; returns the running query.

    With ``every`` (e.g. '1 minute') the query keeps running and picks up new
    files at that interval; without it, it processes the files available now
    and stops.  The stream keeps no state but its place in the landing folder: repeats
    are found in the table itself, also when a batch is done again after a stop.  One
    stream at a time may write to a table.
    """
    airports, carriers = _dims(spark, dims_dir)
    raw = raw_flight_stream(spark, landing_dir, pattern, max_files_per_trigger)
    writer = (raw.writeStream
              .foreachBatch(lambda batch, _: add_clean_rows(batch, airports, carriers, table_dir))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, every).start()


def run_clean_stream(spark: SparkSession, landing_dir: str, dims_dir: str, table_dir: str,
                     checkpoint_dir: str, pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean all files available now, appending new clean rows to ``table_dir``,
    and return the table."""
    start_clean_stream(spark, landing_dir, dims_dir, table_dir, checkpoint_dir, pattern,
                       max_files_per_trigger).awaitTermination()
    return read_clean_rows(spark, table_dir)


def start_report_stream(spark: SparkSession, report: Callable[[DataFrame], DataFrame],
                        landing_dir: str, dims_dir: str, table_dir: str, checkpoint_dir: str,
                        pattern: str | None = None, max_files_per_trigger: int | None = None,
                        every: str | None = None) -> StreamingQuery:
    """Start keeping a report current; returns the running query.

    The report operator is the batch one, applied to the streaming clean table
    as a stateful aggregation.  ``read_report`` gives its latest complete result.
    ``every`` works as in ``start_clean_stream``.  This one query also remembers every
    flight, to leave out repeats.  For flights that keep coming for years, or several
    reports, run a cleaning stream and let ``start_clean_report_stream`` read its table.
    """
    airports, carriers = _dims(spark, dims_dir)
    raw = raw_flight_stream(spark, landing_dir, pattern, max_files_per_trigger)
    return _publish(report(clean_stream(raw, airports, carriers)), table_dir, checkpoint_dir, every)


def start_clean_report_stream(spark: SparkSession, report: Callable[[DataFrame], DataFrame],
                              clean_dir: str, table_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None,
                              every: str | None = None) -> StreamingQuery:
    """Start keeping a report on a cleaning stream's table current.

    The table has no duplicates, so the state holds the report's groups only.
    """
    clean = (_reader(spark, max_files_per_trigger).schema(StructType([*schemas.CLEAN, *STORED_WITH]))
             .parquet(clean_dir).select(schemas.CLEAN_NAMES))
    return _publish(report(clean), table_dir, checkpoint_dir, every)


def _publish(result: DataFrame, table_dir: str, checkpoint_dir: str,
             every: str | None) -> StreamingQuery:
    """Write the complete result of each batch, with its order, to a folder of its own.

    Earlier results stay, so readers always find a complete one; a batch that is
    replayed after a stop writes its own folder again.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("position", F.monotonically_increasing_id()).coalesce(1)
         .write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch={batch_id}"))

    writer = (result.writeStream.outputMode("complete")
              .foreachBatch(publish)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, every).start()


def read_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete result of a report stream, in the report's order."""
    results = spark.read.parquet(table_dir)
    newest = results.agg(F.max("batch")).first()[0]
    return (results.where(F.col("batch") == F.lit(newest)).orderBy("position")
            .drop("batch", "position"))


def run_report_stream(spark: SparkSession, report: Callable[[DataFrame], DataFrame],
                      landing_dir: str, dims_dir: str, table_dir: str, checkpoint_dir: str,
                      pattern: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring a report up to date with all files available now and return its table."""
    start_report_stream(spark, report, landing_dir, dims_dir, table_dir, checkpoint_dir,
                        pattern, max_files_per_trigger).awaitTermination()
    return read_report(spark, table_dir)


# --- jobs over the raw flight file(s) of a data folder ---------------------------

def _raw_files(spark: SparkSession, data_dir: str) -> str:
    """The raw flights of a data folder, be they one file or a folder of part files.

    A stream takes a single file only from a pattern, and this one fits no other table.
    """
    return f"{data_dir.rstrip('/')}/raw_flight[s].{input_format(spark)}"


def _clean_to(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    return run_clean_stream(spark, _raw_files(spark, data_dir), data_dir, f"{base}/clean",
                            f"{base}/clean_checkpoint")


def streaming_flight_cleaning(spark: SparkSession, data_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Clean raw flight files of ``data_dir`` as a stream and return the clean table."""
    return _clean_to(spark, data_dir, (out_dir or work_dir(spark, "streaming_cleaning")).rstrip("/"))


def _report_job(op: Callable[[DataFrame], DataFrame], name: str):
    def job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
        base = (out_dir or work_dir(spark, name)).rstrip("/")
        _clean_to(spark, data_dir, base)
        table = f"{base}/{name}"
        start_clean_report_stream(spark, op, f"{base}/clean", table,
                                  f"{table}_checkpoint").awaitTermination()
        return read_report(spark, table)
    job.__name__ = name
    job.__qualname__ = name
    job.__doc__ = (f"Streaming version of: {op.__doc__.strip().splitlines()[0]}\n\n"
                   "Cleans the raw flight files of ``data_dir`` as a stream and keeps the report on"
                   " the clean table current.  Reports with one ``out_dir`` share that table, and"
                   " later calls go on where the last one stopped.")
    return job


streaming_cancellations_by_month = _report_job(reports.cancellations_by_month,
                                               "streaming_cancellations_by_month")
streaming_state_delay_rate = _report_job(reports.state_delay_rate, "streaming_state_delay_rate")
streaming_airline_avg_delay = _report_job(reports.airline_avg_delay,
                                          "streaming_airline_avg_delay")
streaming_delay_cause_counts = _report_job(reports.delay_cause_counts,
                                           "streaming_delay_cause_counts")
streaming_daily_operations = _report_job(reports.daily_operations, "streaming_daily_operations")
