"""The reporting batch: clean once, then publish every report and map table.

The clean table is written once (Parquet, partitioned by Month so monthly
reports and reruns can prune) and all reports read it back, instead of each
report repeating the joins and the duplicate removal over the raw flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import reports
from tarmac.operators.maps import state_metric_map
from tarmac.plans.common import clean_table, output_dir, sub
from tarmac.sources.delimited import read_csv_typed, write_csv
from tarmac.sources.tables import read_table

REPORTS = {
    "airline_avg_delay": reports.airline_avg_delay,
    "cancellations_by_month": reports.cancellations_by_month,
    "cancellations_by_weekday": reports.cancellations_by_weekday,
    "operated_by_month": reports.operated_by_month,
    "operated_by_weekday": reports.operated_by_weekday,
    "delay_cause_counts": reports.delay_cause_counts,
    "state_delay_rate": reports.state_delay_rate,
    "state_total_delays": reports.state_total_delays,
    "popular_destinations": reports.popular_destinations,
}
MAPS = {
    "state_delay_rate_map": ("state_delay_rate", "OriginState", "DelayRate"),
    "state_total_delays_map": ("state_total_delays", "OriginState", "TotalDelays"),
    "popular_destinations_map": ("popular_destinations", "DestState", "TotalFlights"),
}


def flight_report_batch(spark: SparkSession, data_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Clean the raw flights, then write the nine reports and three map tables.

    Layout under ``out_dir``: ``clean/`` (Parquet by Month), one folder of
    delimited text per report and map table.  Returns one row per output:
    output name, folder and row count.
    """
    out = output_dir(spark, out_dir, "flight_report_batch")
    clean_path = sub(out, "clean")
    clean_table(spark, data_dir).write.mode("overwrite").partitionBy("Month").parquet(clean_path)
    clean = spark.read.parquet(clean_path).select(schemas.CLEAN_NAMES)
    state_names = read_table(spark, data_dir, "state_names")
    state_shapes = read_table(spark, data_dir, "state_shapes")

    written: list[tuple[str, str]] = []
    for name, op in REPORTS.items():
        path = sub(out, name)
        write_csv(op(clean), path, header=True, mode="overwrite")
        written.append((name, path))
    for name, (source, code_col, metric) in MAPS.items():
        # the map tables join the small report files just written, instead of
        # aggregating the clean table again
        path = sub(out, name)
        report = read_csv_typed(spark, sub(out, source), REPORTS[source](clean).schema,
                                header=True)
        write_csv(state_metric_map(report, code_col, metric, state_names, state_shapes),
                  path, header=True, mode="overwrite")
        written.append((name, path))

    summary = None
    for name, path in written:
        part = (spark.read.option("header", "true").csv(path)
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("output"), F.lit(path).alias("path"), "rows"))
        summary = part if summary is None else summary.unionByName(part)
    clean_rows = (spark.read.parquet(clean_path).agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit("clean").alias("output"), F.lit(clean_path).alias("path"),
                          "rows"))
    return clean_rows.unionByName(summary)
