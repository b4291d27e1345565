"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

The starting centroids serve as fixed pivots, and each vector's distances to them
are stored once.  By Ptolemy's inequality a pair of pivots then bounds the distance
to any later centroid from below, so most far centroids need no look at the
vector's components.  What the bounds leave open is computed exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tarmac.session import materialize

#: Whole numbers for each unit of a component, and the largest one: with up to 64
#: components, squared distances then fit into 64 bits.
SCALE, LARGEST = 256, 1 << 27
#: Up to here, and with up to 64 components, doubles hold squared distances exactly.
EXACT = 1 << 22
#: Second pivots tried for each centroid, and the room for rounding in the bounds.
PARTNERS, ROUNDING = 4, 1e-6


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    large = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > EXACT
    a, b = (x.astype(object if large else float) for x in (vectors, centroids))
    return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)


def lower_bounds(cached: np.ndarray, pivots: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Distances that each vector has to each centroid at least.

    For pivots p and s: ``d(v, c) * d(p, s) >= |d(v, p) * d(c, s) - d(v, s) * d(c, p)|``.
    The bound is close if p is near the centroid and s far from it.
    """
    between = np.sqrt(squared_distances(pivots, pivots))
    to_pivot = np.sqrt(squared_distances(centroids, pivots))
    near, each = to_pivot.argmin(1), np.arange(len(centroids))
    bounds = np.zeros((len(cached), len(centroids)))
    for far in np.argsort(-between[near], 1, kind="stable")[:, :PARTNERS].T:
        one, other = cached[:, near] * to_pivot[each, far], cached[:, far] * to_pivot[each, near]
        apart = between[near, far]
        low = np.abs(one - other) - ROUNDING * (one + other)
        np.maximum(bounds, np.divide(low, apart, out=np.zeros_like(low), where=apart > 0), out=bounds)
    return bounds


def nearest(vectors: np.ndarray, cached: np.ndarray, pivots: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, of equals the first, and its squared distance.

    The most promising centroid is measured first; then only those whose lower
    bound does not exceed what was found.
    """
    bounds = lower_bounds(cached, pivots, centroids)
    number, best = bounds.argmin(1), np.empty(len(vectors), np.int64)
    for k in np.unique(number):
        best[number == k] = squared_distances(vectors[number == k], centroids[k:k + 1])[:, 0]
    for k in range(len(centroids)):
        open_ = np.flatnonzero((bounds[:, k] <= np.sqrt(best) * (1 + ROUNDING)) & (number != k))
        found = squared_distances(vectors[open_], centroids[k:k + 1])[:, 0]
        closer = (found < best[open_]) | (found == best[open_]) & (k < number[open_])
        number[open_[closer]], best[open_[closer]] = k, found[closer]
    return number, best


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, size: int = 64,
                    id_column: str = "vec_id", vector_column: str = "embedding",
                    keep: Iterable[str] | None = None) -> DataFrame:
    """``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and
    ``centroid_sha256`` of each vector, beside its ``keep`` columns as ``row``.

    A component x counts as ``floor(256 * x)``, at most 2^27 either way.  Vectors
    without exactly ``size`` components (64 or fewer), or with one that is null or
    not finite, are left out.  The vectors whose ``seed:id`` has the smallest
    SHA-256 are the first centroids (a null id counts as empty text, repeated ids go
    by components); if there are fewer vectors than ``clusters``, each starts one.
    Every round moves centroids to the floor of their vectors' mean, and empty ones
    stay.  Repeated rows count and come out each time.  Without vectors there are no
    rows.  Sums of squares beyond 64 bits are null.
    """
    keep = vectors.columns if keep is None else list(keep)
    x = F.col(f"`{vector_column}`")
    usable = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(
        v.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST)))).cast("int"))
    usable = vectors.where(F.coalesce(usable, F.lit(False)))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit(""))), 256)
    first = (usable.select(order.alias("hash"), whole.alias("whole")).orderBy("hash", "whole")
             .limit(clusters).collect())
    pivots = np.array([r["whole"] for r in first], np.int64).reshape(-1, size)
    packed = usable.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), whole.alias("whole"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = np.sqrt(squared_distances(matrix(batch.column(1), size), pivots)).astype(np.float32)
            cached = pa.ListArray.from_arrays(np.arange(len(distances) + 1, dtype=np.int32) * len(pivots),
                                              distances.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, cached], names=["row", "whole", "cached"])

    row = packed.schema["row"]
    stored = materialize(packed.mapInArrow(measure, StructType(
        [row, *StructType.fromDDL("whole array<int>, cached array<float>").fields])))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        whole = matrix(batch.column("whole"), size).astype(np.int64)
        return whole, *nearest(whole, matrix(batch.column("cached"), len(pivots)).astype(float), pivots, centroids)

    centroids = pivots
    for _ in range(rounds if len(pivots) else 0):
        centroids = moved(stored, assigned, centroids)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, number, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(number, pa.int32()), pa.array(distance)],
                                             names=["row", "cluster", "distance"])

    found = materialize(stored.mapInArrow(finish, StructType(
        [row, *StructType.fromDDL("cluster int, distance bigint").fields])))
    inertia = {k: int(s) for k, s in found.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    total = sum(inertia.values())
    known = [(k, *(s if s < 1 << 63 else None for s in (inertia.get(k, 0), total)),
              hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    named = found.sparkSession.createDataFrame(
        known, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return (found.join(F.broadcast(named), "cluster")  # one row for each centroid
            .select("row", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))


def moved(stored: DataFrame, assigned, centroids: np.ndarray) -> np.ndarray:
    """The centroids after a round.  Each task adds up its vectors by cluster, so that
    only one row for each task and cluster is shuffled."""
    size = centroids.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), size), np.int64)
        for batch in batches:
            whole, number, _ = assigned(batch, centroids)
            counts += np.bincount(number, minlength=len(centroids))
            for k in np.unique(number):
                sums[k] += whole[number == k].sum(0)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(some, pa.int32()), "n": counts[some],
                                          "sums": pa.array(sums[some].tolist(), pa.list_(pa.int64()))})

    added = stored.mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>")
    total = added.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(
        *[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)]).alias("sums"))
    after = centroids.copy()
    for cluster, n, sums in total.collect():
        after[cluster] = [int(s) // n for s in sums]
    return after
