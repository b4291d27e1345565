"""How much of each source a training mix takes.

Targets follow the sources' weights, up to a number of passes over a source.  A
mix consists of equal blocks of words; Sainte-Laguë apportionment deals the
blocks of each shard to the sources, and a seeded order picks what fills them.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.joins import broadcast_if, fits_broadcast
from tarmac.session import materialize

WORDS = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORDS)
WEIGHTS = (5, 2, 1)
#: Words of a block, and of a shard before any repeats.
BLOCK_WORDS, SHARD_WORDS = 16, 250_000
#: Words that a source has in a shard at least, and blocks that the mix takes of it there,
#: so that rounding to whole blocks matters little for rare sources too.
LEAST_WORDS, LEAST_BLOCKS = 1024, 8


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5,
                   passes: float = 2.0) -> DataFrame:
    """``target`` words of each ``source`` from its ``source_size``.

    The sources, by code point with null last, take the weights in turn and share
    ``total`` times all words.  No target is above ``passes`` times its source; the
    rest goes to the others by weight.  The level at which the shares fill up is
    the largest that any set of full sources, taken in the order they fill,
    leaves for the others.  The table has one row for each source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    place = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place))
    most = passes * F.col("source_size")
    filled = Window.orderBy(most / F.col("weight"), F.col("source").isNull(), "source")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = F.max((total * F.col("all_words") - F.col("full")) / F.col("open")).over(everything)
    return (weighted
            .withColumn("all_words", F.sum("source_size").over(everything))
            .withColumn("full", F.coalesce(F.sum(most).over(before), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(everything)
                        - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
            .withColumn("target", F.least(most, level * F.col("weight")))
            .select("source", "source_size", "target"))


def apportion(shares: DataFrame, group: str, share: str) -> DataFrame:
    """Adds ``quota``, whole numbers with the rounded sum of the shares, by group.

    Sainte-Laguë: a seat goes to the highest quotient of a share and 1, 3, 5, ...
    A share's final quota is within reach of its rounded share, so only the seats
    near that are dealt one by one.
    """
    each = Window.partitionBy(group)
    part = F.when(F.col("_all") > 0, F.col(share) / F.col("_all")).otherwise(0.0)
    near = (shares.withColumn("_all", F.sum(share).over(each)).withColumn("_n", F.count("*").over(each))
            .withColumn("_seats", F.round("_all").cast("bigint"))
            .withColumn("_least", F.greatest(F.lit(0), F.floor(part * (F.col("_seats") - F.col("_n") / 2) - 0.5)))
            .withColumn("_most", F.ceil(part * (F.col("_seats") + F.col("_n") / 2) + 0.5)))
    seats = near.withColumn("_seat", F.explode(F.sequence("_least", "_most")))
    order = Window.partitionBy(group).orderBy((F.col(share) / (2 * F.col("_seat") + 1)).desc(), "source", "_seat")
    given = (F.row_number().over(order) <= F.col("_seats") - F.col("_least_sum")) & (F.col(share) > 0)
    least = near.groupBy(group).agg(F.sum("_least").alias("_least_sum"))
    names = shares.columns
    return (seats.join(least, group).withColumn("_given", given.cast("bigint"))
            .groupBy(*names, "_least").agg(F.sum("_given").alias("_given"))
            .withColumn("quota", F.col("_least") + F.col("_given")).select(*names, "quota"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, total: float = 1.5,
                passes: float = 2.0, seed: int = 0, block_words: int = BLOCK_WORDS,
                shard_words: int = SHARD_WORDS, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``size``, ``source_size``, ``target`` and ``taken`` of each document, beside ``row``.

    ``size`` counts the words of ``text`` (0 if null) and ``taken`` those that the
    mix takes, repeats counted, never more than ``passes`` times the size rounded
    up.  Documents are dealt to shards by a seeded hash, those of rare sources to few, and
    laid end to end within each source there; the blocks go round that line, whole rounds first.  Reruns
    agree, also about repeated rows, which are documents like any other.  An empty
    table gives an empty result.
    """
    sized = materialize(docs.select(
        F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"),
        docs["source"], F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), F.struct(*docs.columns)).alias("draw")))
    targets = materialize(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                         weights, total, passes))
    loads = sized.groupBy("source").agg(F.sum(F.greatest("size", F.lit(1))).alias("load"))
    shards = max(1, round((loads.agg(F.sum("load")).first()[0] or 0) / shard_words))
    spread = F.least(F.lit(shards), F.greatest(F.lit(1), F.floor(F.col("load") / LEAST_WORDS)))
    used = F.least("spread", F.greatest(F.lit(1), F.floor(F.col("target") / (LEAST_BLOCKS * block_words))))
    named = targets.withColumnRenamed("source", "_source")
    known = materialize(loads.join(named, loads["source"].eqNullSafe(named["_source"])).withColumn("spread", spread)
                        .select("_source", "source_size", "target", "spread", used.alias("used")))
    small = fits_broadcast(known)
    sized = (sized.join(broadcast_if(known, small), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("place", F.pmod(F.xxhash64("draw"), F.col("spread")))
             .withColumn("shard", F.pmod(F.xxhash64("source") + F.col("place"), F.lit(shards))))
    held = sized.groupBy("shard", "source", "source_size", "target", "spread", "used", "place").agg(
        F.sum("size").alias("held"))
    share = F.col("target") * F.col("held") / F.col("source_size") * F.col("spread") / F.col("used") / block_words
    shares = held.select("shard", "source", "held", F.when((F.col("source_size") > 0) & (F.col("place") < F.col("used")),
                                                           share).otherwise(0.0).alias("share"))
    quotas = apportion(shares, "shard", "share").withColumnsRenamed({"shard": "_shard", "source": "_source"})
    line = Window.partitionBy("shard", "source").orderBy("draw", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
    return (sized.withColumn("end", end)
            .join(quotas, (F.col("shard") == F.col("_shard")) & F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("taken", rounds(F.col("quota") * block_words, F.col("held"), F.col("end"),
                                        F.col("size"), passes))
            .select("row", "size", "source_size", "target", "taken"))


def rounds(wanted: Column, held: Column, end: Column, size: Column, passes: float) -> Column:
    """Words of a document in the first ``wanted`` words of a line that repeats."""
    wanted = F.least(wanted, F.floor(passes * held))
    whole = F.when(held > 0, F.floor(wanted / held)).otherwise(0)
    rest = wanted - whole * held
    return (whole * size + F.greatest(F.lit(0), F.least(size, rest - (end - size)))).cast("bigint")


def first_words(text: str, count: int) -> str:
    """The text up to the end of its word number ``count``."""
    end = 0
    for _, word in zip(range(count), WORD.finditer(text)):
        end = word.end()
    return text[:end]


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The texts of a mix as they are read: documents (``row``, with ``text``) once for each
    reading, the last one only as far as ``taken`` goes.  ``taken`` is then the reading's."""
    cut = F.udf(first_words, "string", useArrow=True)
    reading = F.explode(F.sequence(F.lit(1).cast("bigint"), F.ceil(F.col("taken") / F.col("size"))))
    words = F.least("size", F.col("taken") - (F.col("reading") - 1) * F.col("size"))
    text = F.when(F.col("words") < F.col("size"), cut("row.text", "words")).otherwise(F.col("row.text"))
    return (mixed.where("taken > 0").withColumn("reading", reading).withColumn("words", words)
            .withColumn("row", F.col("row").withField("text", text))
            .select("row", "size", "source_size", "target", F.col("words").alias("taken")))
