"""Mixing of sources to target weights, by thresholds on a hash instead of sorting.

Every document has a fixed hash.  A source's share is the documents below a
threshold, so a smaller budget always takes a subset of a larger one.  The
threshold comes from a histogram of sizes by leading hash bits; only the bucket
the budget ends in is looked at more closely, with the next bits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import checkpoint_root

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Hash bits that each histogram resolves.  Hashes have 60 bits.
BITS, HASH_BITS = 12, 60

#: Sources up to which their targets are sent to every task.
FEW_SOURCES = 10_000


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], most_repeats: int) -> dict[str | None, float]:
    """Each source's target, sharing the total size by weight.

    Sources take the weights in turn, in code point order with null last.  No
    target exceeds ``most_repeats`` times its source; the excess is shared anew
    among the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    left, free, targets = float(sum(sizes.values())), set(order), {}
    while free:
        share = left / sum(weight[s] for s in order if s in free)
        over = [s for s in order if s in free and weight[s] * share > most_repeats * sizes[s]]
        if not over:
            return targets | {s: weight[s] * share for s in free}
        for source in over:
            targets[source] = float(most_repeats * sizes[source])
            left -= targets[source]
            free.remove(source)
    return targets


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document, so that sources reach their targets.

    Returns every row of ``docs`` with ``size`` (words of its text),
    ``source_size``, ``target`` (its source's), ``copies`` and ``taken`` (words
    in all copies).  All documents of a source get the whole copies its target
    asks for; the rest of the budget goes to those below the source's hash
    threshold, and to the one above it whose size comes closest to what is then
    missing.  Whole documents are taken, so sources come near their targets but
    may not hit them.  The choice depends on id and text alone: reruns agree,
    and exact repeats of a row share one decision.

    A null text has size 0, a null source is a source of its own.  Columns named
    like the results are replaced.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.drop("size", "source_size", "target", "copies", "taken", "mix_hash")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64("text")), 64 - HASH_BITS)
    sized = docs.withColumns({"size": size, "mix_hash": place})

    small = sized.select("source", "size", "mix_hash").checkpoint()
    totals = {r["source"]: r["size"] for r in small.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(totals, weights, most_repeats)
    whole = {s: min(int(t // totals[s]), most_repeats) if totals[s] else 1 for s, t in targets.items()}
    budgets = {s: targets[s] - whole[s] * totals[s] for s in targets}
    limits = thresholds(small, budgets)
    last = closest(small, limits)

    plan = spark.createDataFrame(
        [(s, totals[s], targets[s], whole[s], limits[s][0], last.get(s, -1)) for s in totals],
        "of_source string, source_size long, target double, whole int, below long, last long",
    )
    if len(totals) <= FEW_SOURCES:
        plan = F.broadcast(plan)
    copies = plan["whole"] + ((sized["mix_hash"] < plan["below"]) | (sized["mix_hash"] == plan["last"])).cast("int")
    # Columns are named by their table, as ``docs`` may have any others.
    return sized.join(plan, sized["source"].eqNullSafe(plan["of_source"]), "left").select(
        *[sized[c] for c in docs.columns],
        sized["size"],
        plan["source_size"],
        plan["target"],
        copies.alias("copies"),
        (sized["size"] * copies).alias("taken"),
    )


def thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, tuple[int, float]]:
    """Per source, the hash below which documents still fit its budget, and what they leave of it.

    Each round sums sizes by the next hash bits inside the bucket where the
    budget runs out.  It ends when that bucket holds a single hash.
    """
    spark = sized.sparkSession
    found: dict[str | None, tuple[int, float]] = {}
    open_at = {source: (0, budget) for source, budget in budgets.items()}  # bucket's first hash, budget left there
    shift = HASH_BITS
    while open_at and shift:
        shift -= BITS
        bounds = spark.createDataFrame(
            [(s, low, left) for s, (low, left) in open_at.items()], "of_source string, low long, budget double"
        )
        if len(open_at) <= FEW_SOURCES:
            bounds = F.broadcast(bounds)
        inside = F.col("source").eqNullSafe(F.col("of_source")) & (
            F.shiftright("mix_hash", shift + BITS) == F.shiftright("low", shift + BITS)
        )
        buckets = (
            sized.join(bounds, inside)
            .groupBy("source", "budget", F.shiftright("mix_hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("size"), F.min("mix_hash").alias("least"), F.max("mix_hash").alias("most"))
        )
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        boundary = (
            buckets.withColumn("upto", upto)
            .where(F.col("upto") > F.col("budget"))
            .groupBy("source")
            .agg(F.min_by(F.struct("bucket", "size", "least", "most", "upto", "budget"), "bucket").alias("at"))
            .select("source", "at.*")
        )
        rows = {r["source"]: r for r in boundary.collect()}
        for source, (low, left) in list(open_at.items()):
            row = rows.get(source)
            if row is None:  # the budget takes all that is there
                found[source] = (low + (1 << shift + BITS), 0.0)
                del open_at[source]
                continue
            left -= row["upto"] - row["size"]
            if row["least"] == row["most"]:
                found[source] = (row["least"], left)
                del open_at[source]
            else:
                open_at[source] = (row["bucket"] << shift, left)
    return found


def closest(sized: DataFrame, limits: dict[str | None, tuple[int, float]]) -> dict[str | None, int]:
    """Per source, the hash of the document above the threshold that best fills what is left."""
    open_at = [(source, below, left) for source, (below, left) in limits.items() if left >= 1]
    if not open_at:
        return {}
    bounds = sized.sparkSession.createDataFrame(open_at, "of_source string, below long, left double")
    if len(open_at) <= FEW_SOURCES:
        bounds = F.broadcast(bounds)
    miss = F.abs(F.col("size") - F.col("left"))
    rows = (
        sized.join(bounds, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("mix_hash") >= F.col("below")))
        .where(miss < F.col("left"))
        .groupBy("source")
        .agg(F.min_by("mix_hash", F.struct(miss, "mix_hash")).alias("at"))
    )
    return {r["source"]: r["at"] for r in rows.collect()}


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """The mix itself: each document as often as ``mix`` takes it, with the columns of ``docs``."""
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    return mix(rows, weights, most_repeats).select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")
