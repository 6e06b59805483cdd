"""The tree of shared beginnings of conversations, with totals for every branch.

A node stands for a distinct sequence of first turns.  The tree is built by
halves, as a van Emde Boas layout is: cut all sequences at half their depth,
name the cut prefixes, and build the upper tree and the lower trees, each in the
same way.  All trees of one height are built at the same time, so a tree of any
depth takes two rounds for each doubling of the depth:

* On the way up to whole sequences, each turn of a lower half puts the name of
  its cut prefix before its own.
* Then totals are grafted: what the top of a lower tree adds up to goes to all
  nodes above it in the upper tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.batches import table
from encore.session import checkpoint_root

#: Ids that are written as one piece of text.
PIECE = 50_000


def named(*parts: Column) -> Column:
    """A name of 16 bytes for what the parts hold."""
    return F.unhex(F.md5(F.concat(*parts)))


def numbered(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, name, words, last``: the turns of each conversation from 1 on, in order.

    Turns are sorted over all tasks and counted within each task's share, so a
    very long conversation is spread like any other.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        named(F.octet_length(role).cast("string"), F.lit(":"), role, text).alias("name"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    rows = rows.checkpoint()  # sorting reads its input twice, and texts are large
    order = ["conv_id", F.asc_nulls_first("turn"), "name"]
    rows = rows.repartitionByRange(*order).withColumn("share", F.spark_partition_id()).checkpoint()
    shares = rows.groupBy("conv_id", "share").count()
    whole = Window.partitionBy("conv_id")
    shares = shares.select(
        "conv_id",
        "share",
        (F.sum("count").over(whole.orderBy("share")) - F.col("count")).alias("before"),
        F.sum("count").over(whole).alias("total"),
    )
    place = F.row_number().over(Window.partitionBy("conv_id", "share").orderBy(*order[1:]))
    placed = rows.withColumn("place", place).join(shares, ["conv_id", "share"])
    depth = F.col("place") + F.col("before")
    return placed.select("conv_id", depth.alias("depth"), "name", "words", (depth == F.col("total")).alias("last"))


def prefixes(steps: DataFrame, deepest: int) -> DataFrame:
    """``steps`` with each turn named by the whole sequence up to it, not by its own content."""
    half = 1
    while half <= deepest:
        tree, inside = F.floor(F.col("depth") / (2 * half)).alias("tree"), F.col("depth") % (2 * half)
        cuts = steps.where(inside == half - 1).select("conv_id", tree, F.col("name").alias("cut"))
        lower = steps.where(inside >= half).withColumn("tree", tree).join(cuts, ["conv_id", "tree"])
        lower = lower.withColumn("name", named("cut", "name")).select(steps.columns)
        steps = steps.where(inside < half).unionByName(lower).checkpoint()
        half *= 2
    return steps


def grafted(own: DataFrame, steps: DataFrame, deepest: int, totals: list[str]) -> DataFrame:
    """The sums of ``totals`` over the subtree of every node: ``name`` and the totals.

    ``own`` has each node's ``name``, ``depth``, a member's ``conv_id`` and its
    own values.  The path of one member leads to all nodes above.
    """
    sums = [F.sum(c).alias(c) for c in totals]
    parts, half = own, 1
    path = steps.select("conv_id", "depth", "name")
    while half <= deepest:
        tree, inside = F.floor(F.col("depth") / (2 * half)).alias("tree"), F.col("depth") % (2 * half)
        tops = parts.where(inside == half).groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums)
        above = path.where(inside < half).withColumn("tree", tree)
        raised = tops.select("conv_id", tree, *totals).join(above, ["conv_id", "tree"])
        raised = raised.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), *sums)
        parts = parts.unionByName(raised.checkpoint())
        half *= 2
    return parts.groupBy("name").agg(*sums)


def id_digests(members: DataFrame) -> DataFrame:
    """``name, ends_sha256``: the SHA-256 of each name's ids in order, joined by commas.

    Ids are sorted over all tasks and written as pieces of text there.  The task
    that digests a name reads a few pieces in order and holds one at a time.
    """
    pieces = pa.schema([("name", pa.binary()), ("first", pa.int64()), ("ids", pa.string())])
    digests = pa.schema([("name", pa.binary()), ("ends_sha256", pa.string())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE):
                ids, runs = batch["conv_id"].slice(start, PIECE).to_pylist(), pa.compute.run_end_encode(batch["name"].slice(start, PIECE))
                ends = runs.run_ends.to_pylist()
                begins = [0, *ends[:-1]]
                texts = [",".join(map(str, ids[a:b])) for a, b in zip(begins, ends, strict=True)]
                yield table(pieces, name=runs.values, first=[ids[a] for a in begins], ids=texts)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, state = None, sha256()
        for batch in batches:
            done = []
            for now, ids in zip(batch["name"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if now == name:
                    state.update(b",")
                else:
                    done.append((name, state.hexdigest()))
                    name, state = now, sha256()
                state.update(ids.encode())
            done = [d for d in done if d[0] is not None]
            yield table(digests, name=[d[0] for d in done], ends_sha256=[d[1] for d in done])
        if name is not None:
            yield table(digests, name=[name], ends_sha256=[state.hexdigest()])

    by_id = members.select("name", "conv_id").repartitionByRange("name", "conv_id").sortWithinPartitions("name", "conv_id")
    written = by_id.mapInArrow(write, "name binary, first long, ids string")
    return written.repartition("name").sortWithinPartitions("name", "first").mapInArrow(digest, "name binary, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may add ids
    (``conv_id``) of conversations without turns.  Returns

    * ``conv_id``: the smallest conversation that begins so; ``depth``: its turns,
    * ``parent_conv_id``: ``conv_id`` of the beginning one turn shorter,
    * ``n_convs``: the conversations that begin so; ``n_children``: how many
      different turns follow,
    * ``n_leaves``: the beginnings from here on that nothing follows,
    * ``saved_tokens``: the words that need not be read again if each shared turn
      is read once, from here on,
    * ``ends_sha256``: a digest of the ids of conversations that end here.

    Turns are in order of ``turn``, null first; equal numbers are ordered by a
    digest of what they say, and repeated rows are turns of their own.  A null
    role or text counts as empty.  Rows without ``conv_id`` belong to no
    conversation and are left out.  Other columns are ignored.  Without any
    conversation there is no row.
    """
    checkpoint_root(turns.sparkSession)
    steps = numbered(turns).checkpoint()
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id"))
    ids = ids.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    lengths = steps.where("last").select("conv_id", F.lit(False).alias("last"))
    start = ids.join(lengths, "conv_id", "left").select(
        "conv_id", F.lit(0).cast("long").alias("depth"), named(F.lit("")).alias("name"), F.lit(0).cast("long").alias("words"), F.coalesce("last", F.lit(True)).alias("last")
    )
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    steps = prefixes(start.unionByName(steps), deepest).checkpoint()

    nodes = steps.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.first("words").alias("words")
    )
    before = steps.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    nodes = nodes.join(before, ["conv_id", "depth"], "left").checkpoint()
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("name")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")).checkpoint()
    own = nodes.select(
        "name", "conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    )
    totals = grafted(own, steps, deepest, ["n_leaves", "saved_tokens"])
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(totals, "name")
        .join(id_digests(steps.where("last")), "name", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
