"""Exact top-k search over integer vectors by block-at-a-time pruning.

Vectors are reordered so that similar ones stand together and cut into blocks of
neighbouring rows.  A block keeps, for each term (dimension), the least and the
largest weight in it; their products with a query's weights add up to a bound on
every score in the block.  A query takes its blocks in order of that bound and
stops as soon as no bound reaches its k-th best score.  Nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.batches import table
from encore.session import checkpoint_root

#: Rows of a block, of a shard (the blocks one task holds) and queries that meet a shard at once.
BLOCK, SHARD, QUERIES = 64, 8192, 8192

#: Vectors and centres that the order of rows is fitted on.  It affects speed alone.
SAMPLE, CENTRES = 4096, 64

#: Most bytes of shard bounds that every task gets.  Beyond, queries go to all shards.
BOUNDS = 64 << 20

#: Below every score.
LOWEST = -(1 << 62)


def weights(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, weights``: floor(scale * x) of each component; unusable vectors are left out."""
    x = F.col("embedding")
    usable = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (
        vectors.where(F.col("vec_id").isNotNull() & usable)
        .select(F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("weights"))
        .groupBy("vec_id")
        .agg(F.min("weights").alias("weights"))
    )


def centres(sample: np.ndarray) -> np.ndarray:
    """Centres of a few rounds of k-means from evenly spaced rows."""
    found = sample[:: max(1, len(sample) // CENTRES)][:CENTRES]
    for _ in range(5):
        nearest = closest(sample, found)
        counts = np.bincount(nearest, minlength=len(found))[:, None]
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        found = np.where(counts > 0, sums / np.maximum(counts, 1), found)
    return found


def closest(rows: np.ndarray, found: np.ndarray) -> np.ndarray:
    return (rows @ found.T - (found**2).sum(1) / 2).argmax(1)


class Blocks:
    """A shard's vectors, ordered and cut into blocks."""

    def __init__(self, cluster: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T[:2], cluster))
        self.ids, self.vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK)
        self.most = np.maximum.reduceat(self.vectors, starts)
        self.least = np.minimum.reduceat(self.vectors, starts)
        self.first_id = np.minimum.reduceat(self.ids, starts)

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, floor: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Each query's best ids and scores here, of those that reach its ``floor``."""
        bounds = np.maximum(queries, 0) @ self.most.T + np.minimum(queries, 0) @ self.least.T
        found = []
        for query, query_id, bound, least in zip(queries, own, bounds, floor, strict=True):
            ids, scores, worst_id = self.ids[:0], self.vectors[:0, 0], None
            blocks = np.argsort(-bound, kind="stable")
            # Blocks come in growing groups, so that a query with few to see does little.
            at, step = 0, 4
            while at < len(blocks):
                group = blocks[at : at + step]
                useful = bound[group] >= least
                if worst_id is not None:  # a tie needs a smaller id
                    useful &= (bound[group] > least) | (self.first_id[group] < worst_id)
                if bound[group[0]] < least:
                    break
                rows = (group[useful, None] * BLOCK + np.arange(BLOCK)).ravel()
                rows = rows[rows < len(self.ids)]
                score = self.vectors[rows] @ query
                keep = (score >= least) & (self.ids[rows] != query_id)
                ids, scores = np.concatenate((ids, self.ids[rows][keep])), np.concatenate((scores, score[keep]))
                if len(ids) >= k:
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                    least, worst_id = scores[-1], ids[-1]
                at += step
                step *= 2
            found.append((ids, scores))
        return found


def top_k(vectors: DataFrame, k: int = 20, scale: int = 64, every: int = 20) -> DataFrame:
    """The ``k`` best matches of each query among all other vectors.

    Queries are the rows whose ``vec_id`` is divisible by ``every``.  Returns
    ``query_id, rank, vec_id, score``; the score is the inner product of the
    integer weights, ties go to the smaller ``vec_id``, and a query with fewer
    than ``k`` candidates gets them all.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without ``vec_id``.  Missing trailing components count as zero.
    Rows that repeat a ``vec_id`` count once, with the least vector.  Vectors so
    large that scores may not fit 64-bit integers raise an error.  Other columns
    are ignored.

    A query first searches the shard that holds its own neighbourhood.  Its k-th
    score there is the bar for all other shards: it goes only to those whose
    bounds reach it, and they return only what does.  Shards are equal in size: a
    common vector is spread over many.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = weights(vectors, scale).checkpoint()
    size = F.aggregate("weights", F.lit(0).cast("long"), lambda most, v: F.greatest(most, F.abs(v)))
    length, largest = (max(1, found or 0) for found in rows.agg(F.max(F.size("weights")), F.max(size)).first())
    if length * largest**2 >= 1 << 62:
        raise ValueError(f"components of up to {largest / scale:g} give scores that may not fit 64-bit integers")
    kind = "<i4" if largest < 1 << 31 else "<i8"
    padded = rows.withColumn("weights", F.concat("weights", F.array_repeat(F.lit(0).cast("long"), length - F.size("weights"))))
    sample = padded.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("weights").collect()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    placed = shards(padded, centres(np.array([r["weights"] for r in sample], float)), kind)

    queries = placed.where(F.col("vec_id") % every == 0)
    parts = -(-queries.count() // QUERIES)
    near = search(placed, queries.withColumn("floor", F.lit(LOWEST)), ["shard"], k, kind).checkpoint()
    bar = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))

    last = placed.agg(F.max("shard")).first()[0]
    barred = queries.join(bar, F.col("vec_id") == F.col("query_id"), "left").select(
        *queries.columns, F.coalesce("floor", F.lit(LOWEST)).alias("floor")
    )
    if 2 * (last + 1) * length * np.dtype(kind).itemsize <= BOUNDS:
        sent = useful_shards(barred, placed, kind)
    else:
        others = F.filter(F.sequence(F.lit(0), F.lit(last)), lambda s: s != F.col("home"))
        sent = barred.withColumnRenamed("shard", "home").withColumn("shard", F.explode(others))
    sent = sent.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, parts))))
    met = placed.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, parts - 1)).cast("long"))))
    far = search(met, sent, ["shard", "part"], k, kind)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.unionByName(far).withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def useful_shards(queries: DataFrame, placed: DataFrame, kind: str) -> DataFrame:
    """Each query once for every other shard that may hold a score that reaches its ``floor``.

    A shard's least and largest weight of each dimension bound all scores in it.
    """

    def extremes(rows: pa.Table) -> pa.Table:
        vectors = matrix(rows, kind)
        most, least = (f(vectors, axis=0).astype(kind).tobytes() for f in (np.max, np.min))
        return pa.table({"shard": rows["shard"][:1], "most": pa.array([most]), "least": pa.array([least])})

    found = placed.groupBy("shard").applyInArrow(extremes, "shard int, most binary, least binary").collect()  # within BOUNDS
    shard = np.array([r["shard"] for r in found], np.int32)
    most, least = (np.array([np.frombuffer(r[c], kind) for r in found], np.int64) for c in ("most", "least"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                asked = matrix(batch, kind)
                bounds = np.maximum(asked, 0) @ most.T + np.minimum(asked, 0) @ least.T
                useful = (bounds >= batch["floor"].to_numpy()[:, None]) & (batch["shard"].to_numpy()[:, None] != shard)
                query, at = np.nonzero(useful)
                sent = batch.take(pa.array(query))
                yield sent.set_column(sent.schema.get_field_index("shard"), "shard", pa.array(shard[at]))

    return queries.mapInArrow(run, queries.schema)


def shards(padded: DataFrame, found: np.ndarray, kind: str) -> DataFrame:
    """``vec_id, vector, cluster, shard``: rows near the same centre share shards of equal size."""
    schema = pa.schema([("vec_id", pa.int64()), ("vector", pa.binary()), ("cluster", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = batch.column("weights").flatten().to_numpy().astype(kind).reshape(batch.num_rows, -1)
                cluster = closest(rows.astype(float), found).astype(np.int32)
                vectors = [r.tobytes() for r in rows]
                yield table(schema, vec_id=batch.column("vec_id"), vector=vectors, cluster=pa.array(cluster))

    placed = padded.select("vec_id", "weights").mapInArrow(run, "vec_id long, vector binary, cluster int")
    counts = sorted((r["cluster"], r["count"]) for r in placed.groupBy("cluster").count().collect())
    before, entries = 0, []
    for cluster, count in counts:
        entries += [F.lit(cluster), F.struct(F.lit(before).cast("long").alias("before"), F.lit(count).cast("long").alias("count"))]
        before += count
    at = F.element_at(F.create_map(*entries), F.col("cluster"))
    position = at["before"] + F.pmod(F.xxhash64("vec_id"), at["count"])
    return placed.withColumn("shard", F.floor(position / SHARD).cast("int"))


def search(rows: DataFrame, queries: DataFrame, keys: list[str], k: int, kind: str) -> DataFrame:
    """``query_id, vec_id, score``: each query's best in the shards it is sent to."""

    def run(there: pa.Table, asked: pa.Table) -> pa.Table:
        out: list[list[np.ndarray]] = [[], [], []]
        if there.num_rows and asked.num_rows:
            vectors, wanted = matrix(there, kind), matrix(asked, kind)
            if float(np.abs(vectors).max()) * np.abs(wanted).max() * vectors.shape[1] < 2**53:  # floats are exact
                vectors, wanted = vectors.astype(float), wanted.astype(float)
            blocks = Blocks(there["cluster"].to_numpy(), there["vec_id"].to_numpy(), vectors)
            own = asked["vec_id"].to_numpy()
            for query, (ids, scores) in zip(own, blocks.search(wanted, own, k, asked["floor"].to_numpy()), strict=True):
                for column, values in zip(out, (np.full(len(ids), query), ids, scores), strict=True):
                    column.append(values)
        columns = [np.concatenate([np.zeros(0, np.int64), *c]).astype(np.int64) for c in out]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    queries = queries.toDF(*queries.columns)  # both sides come from one table: columns need new identities
    sides = rows.groupBy(*keys).cogroup(queries.groupBy(*keys))
    return sides.applyInArrow(run, "query_id long, vec_id long, score long")


def matrix(rows: pa.Table | pa.RecordBatch, kind: str) -> np.ndarray:
    vectors = b"".join(rows["vector"].to_pylist())
    return np.frombuffer(vectors, kind).reshape(rows.num_rows, -1).astype(np.int64)
