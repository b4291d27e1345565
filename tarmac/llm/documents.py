"""Reading documents and running Python over their whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What the bytes of a word are not: the six ASCII white-space characters,
#: which are also what ``bytes.split()`` splits at.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Lower-cases A to Z and makes every other ASCII character that is no letter or
#: digit a space; ``text.translate(FOLDED).split()`` then gives the plain words.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
               for b in range(256))


def read_documents(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def annotate(docs: DataFrame, judge: Callable[[Iterable[bytes]], Iterator[tuple]],
             results: str, keep: Iterable[str] | None = None,
             prepare: Callable[[], object] | None = None) -> DataFrame:
    """The documents' ``keep`` columns as the struct ``row``, with result columns.

    ``judge`` gets the texts of a batch as UTF-8 bytes (a null text is empty)
    and gives one tuple per text, in order, for the columns that ``results``
    names as DDL.  ``keep`` is every column if not given.  One narrow pass, so
    a lost executor costs only the batches it held.
    """
    keep = docs.columns if keep is None else list(keep)
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in keep]).alias("row"),
                         F.coalesce(docs["text"], F.lit("")).alias("text"))
    added = StructType.fromDDL(results)
    types = [f.type for f in to_arrow_schema(added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary() if pa.types.is_large_string(
                batch.column(1).type) else pa.binary()).to_pylist()
            columns = list(zip(*judge(texts))) or [[] for _ in types]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)] + [pa.array(c, t) for c, t in zip(columns, types)],
                names=["row", *added.names])

    return packed.mapInArrow(run, StructType([packed.schema["row"], *added.fields]))


def flat(annotated: DataFrame) -> DataFrame:
    """The kept columns and the results side by side; results win a name clash."""
    names = [c for c in annotated.columns if c != "row"]
    kept = [c for c in annotated.schema["row"].dataType.names if c not in names]
    return annotated.select(*[F.col("row")[c].alias(c) for c in kept], *names)


def bounded_sample(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, or all if there are no more, chosen by a hash of their
    values so that reruns agree.  For fitting models, never for results."""
    share = rows / max(df.count(), 1)
    if share >= 1:
        return df
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), *df.columns), F.lit(1 << 30)) < int(share * (1 << 30)))
