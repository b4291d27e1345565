"""Daily summaries of each airline's flights, which merge into any span of days.

A summary holds the number of flights, a sketch of the aircraft seen and a sketch of
the arrival delays, so its size does not grow with the flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import build_date, calendar_day

#: Sizes of the sketches: aircraft are off by about 1.6 %, delays by 0.3 % of the ranks.
AIRCRAFT_BITS, DELAY_VALUES = 12, 1000
DAY = ["UniqueCarrier", "Day"]


def summarize_days(raw: DataFrame) -> DataFrame:
    """One summary for each carrier code and date; rows without either are left out."""
    return (raw.withColumn("Day", calendar_day(build_date())).where("UniqueCarrier is not null and Day is not null")
            .groupBy(*DAY).agg(F.count("*").alias("Flights"),
                               F.hll_sketch_agg("TailNum", AIRCRAFT_BITS).alias("Aircraft"),
                               F.kll_sketch_agg_bigint("ArrDelay", DELAY_VALUES).alias("Delays")))


def _merged():
    return (F.sum("Flights").alias("Flights"), F.hll_union_agg("Aircraft").alias("Aircraft"),
            F.kll_merge_agg_bigint("Delays", DELAY_VALUES).alias("Delays"))


def merge_days(summaries: DataFrame) -> DataFrame:
    """One summary for each carrier and date again, after others were added."""
    return summaries.groupBy(*DAY).agg(*_merged())


def over_spans(summaries: DataFrame, spans: list[tuple[str, str]] | None = None) -> DataFrame:
    """Flights, distinct aircraft, median and 90th percentile of the arrival delay for each
    span of days and carrier.  Equal spans count once."""
    if spans is None:
        days = summaries.agg(F.min("Day").alias("first"), F.max("Day").alias("last"))
        months = summaries.select(F.trunc("Day", "month").alias("first")).distinct()
        chosen = months.select("first", F.last_day("first").alias("last")).unionByName(days).where("first is not null")
    else:
        chosen = summaries.sparkSession.createDataFrame(spans, "first string, last string").select(
            F.col("first").cast("date"), F.col("last").cast("date"))
    some = F.kll_sketch_get_n_bigint("Delays") > 0
    quantile = lambda p: F.when(some, F.kll_sketch_get_quantile_bigint("Delays", F.lit(p))).cast("int")
    return (summaries.join(F.broadcast(chosen.distinct()), F.col("Day").between(F.col("first"), F.col("last")))
            .groupBy("first", "last", "UniqueCarrier").agg(*_merged())
            .select(F.col("first").cast("string").alias("FirstDay"), F.col("last").cast("string").alias("LastDay"),
                    "UniqueCarrier", "Flights", F.hll_sketch_estimate("Aircraft").alias("Aircraft"),
                    quantile(0.5).alias("P50ArrDelay"), quantile(0.9).alias("P90ArrDelay")))
