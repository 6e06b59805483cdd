"""Ledger mechanics: consecutive ids, legs and running balances, budgets.

Consecutive ids (``assign_ids``)
    The postings are globally sorted (range partitioning splits even a
    single hot day across many tasks), each row takes
    ``monotonically_increasing_id`` in sorted order, and the result is
    checkpointed so the ids are fixed and lineage is cut.  Per-partition row
    counts (one row per partition, a bounded table) give each partition its
    offset.  No single-partition window over the data is ever needed.

Running balances (``leg_balances``)
    A posting touches up to two accounts.  Each valid account touched is a
    *leg*.  A leg's balance is its theatre's opening budget plus every delta
    of that theatre not after it in (day, step, ticket) order.  Rather than
    one window per theatre, whose partition would hold all of a busy
    theatre's history in one task, the sum is split in two:

    * per (theatre, day) totals, and a window per theatre over those totals
      (at most one row per horizon day);
    * within one theatre and day, a window over the day's legs.

    Legs of one theatre, day and step share a balance that includes them all
    (a RANGE frame, so peers are included), except ticket legs, which
    advance ticket by ticket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.money import MONEY, whole_units
from encore.operators.postings import LEDGER_ORDER, SOURCE_KEY
from encore.session import checkpoint_root


def assign_ids(df: DataFrame, order_cols, id_col: str = "transaction_id", start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the given order.

    The order must be total for the numbering to be deterministic.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_cols).withColumn("_row", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_row"), 33)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of ``ordered``: bounded by the partition count.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = F.col("_row") - F.shiftleft(F.col("_part"), 33)
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.lit(start) + F.col("_before") + local).cast("long"))
        .drop("_row", "_part", "_before")
    )


def number_postings(postings: DataFrame, start: int = 1) -> DataFrame:
    return assign_ids(postings, LEDGER_ORDER, "transaction_id", start)


def with_account_openings(postings: DataFrame, opening: DataFrame) -> DataFrame:
    """Attach each side's opening budget; null marks an unknown theatre."""
    payer = opening.select(F.col("theatre_id").alias("payer_id"), F.col("opening_budget").alias("_payer_open"))
    receiver = opening.select(F.col("theatre_id").alias("receiver_id"), F.col("opening_budget").alias("_receiver_open"))
    return postings.join(payer, "payer_id", "left").join(receiver, "receiver_id", "left")


def make_legs(postings: DataFrame, opening: DataFrame, literal: bool = False) -> DataFrame:
    """One row per valid account touched by a posting.

    Columns added: ``theatre_id``, ``side`` ('pay' or 'receive'), ``delta``,
    ``opening_budget`` and ``primary`` (the leg whose balance the ledger row
    shows: the payer's if known, else the receiver's).

    With ``literal``, only the posting with the lowest source key per theatre,
    day, step (other than tickets) and side changes the budget, by its own
    delta; the others keep a zero delta.  Travel rows of home runs change
    nothing and are passed over in that choice.
    """
    p = with_account_openings(postings, opening)
    pay = F.struct(
        F.col("payer_id").alias("theatre_id"),
        F.lit("pay").alias("side"),
        F.col("payer_delta").alias("delta"),
        F.col("_payer_open").alias("opening_budget"),
        F.lit(True).alias("primary"),
    )
    receive = F.struct(
        F.col("receiver_id").alias("theatre_id"),
        F.lit("receive").alias("side"),
        F.col("receiver_delta").alias("delta"),
        F.col("_receiver_open").alias("opening_budget"),
        F.col("_payer_open").isNull().alias("primary"),
    )
    legs = (
        p.withColumn("_leg", F.explode(F.array(pay, receive)))
        .where(F.col("_leg.opening_budget").isNotNull())
        .select(*[c for c in p.columns if not c.startswith("_")], "_leg.*")
    )
    if literal:
        home_travel = (F.col("step") == 1) & (F.col("k_host") == F.col("k_company"))
        w = Window.partitionBy("theatre_id", "day", "step", "side").orderBy(home_travel, *SOURCE_KEY)
        first = F.row_number().over(w) == 1
        legs = legs.withColumn("delta", F.when((F.col("step") == 4) | first, F.col("delta")).otherwise(F.lit(0).cast(MONEY)))
    return legs


def leg_balances(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Balance after each leg, and end-of-day balances per theatre.

    Returns ``(legs with balance, day totals)``; the day totals have
    ``theatre_id, day, opening_budget, n_legs, day_delta, end_balance``.
    """
    day_totals = legs.groupBy("theatre_id", "day", "opening_budget").agg(
        F.count(F.lit(1)).alias("n_legs"), F.sum("delta").alias("day_delta")
    )
    through = Window.partitionBy("theatre_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day_totals = day_totals.withColumn(
        "end_balance", (F.col("opening_budget") + F.sum("day_delta").over(through)).cast(MONEY)
    ).withColumn("day_delta", F.col("day_delta").cast(MONEY))

    ticket_step = F.col("step") == 4
    within = (
        Window.partitionBy("theatre_id", "day")
        .orderBy(
            "step",
            F.when(ticket_step, F.col("k_ticket_date")),
            F.when(ticket_step, F.col("k_show")),
            F.when(ticket_step, F.col("k_receiver")),
        )
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    balanced = legs.withColumn("_in_day", F.sum("delta").over(within)).join(
        day_totals.select("theatre_id", "day", F.col("end_balance").alias("_end"), F.col("day_delta").alias("_day")),
        ["theatre_id", "day"],
    )
    balanced = balanced.withColumn("balance", (F.col("_end") - F.col("_day") + F.col("_in_day")).cast(MONEY)).drop(
        "_end", "_day", "_in_day"
    )
    return balanced, day_totals


def ledger_rows(postings: DataFrame, balanced_legs: DataFrame, opening: DataFrame, literal: bool = False) -> DataFrame:
    """One row per posting with the balance it logs.

    The balance is the payer's after the posting when the payer is a valid
    theatre, else the receiver's when that is one, else null.  Postings that
    touch no valid theatre stay in the ledger.  Literal mode logs amount and
    balance in whole units.
    """
    keep = [c for c in postings.columns]
    shown = balanced_legs.where(F.col("primary")).select(*keep, "balance")
    untouched = (
        with_account_openings(postings, opening)
        .where(F.col("_payer_open").isNull() & F.col("_receiver_open").isNull())
        .select(*keep, F.lit(None).cast(MONEY).alias("balance"))
    )
    rows = shown.unionByName(untouched)
    if literal:
        rows = rows.withColumn("amount", whole_units(F.col("amount"))).withColumn("balance", whole_units(F.col("balance")))
    return rows


LEDGER_COLUMNS = ["transaction_id", "day", "payer_id", "receiver_id", "balance", "amount", "label"]


def closing_budgets(opening: DataFrame, legs: DataFrame, as_of=None) -> DataFrame:
    """Opening budget plus every leg's delta up to ``as_of``; idle theatres kept."""
    rows = legs if as_of is None else legs.where(F.col("day") <= F.lit(as_of))
    moved = rows.groupBy("theatre_id").agg(F.sum("delta").alias("_moved"))
    return opening.join(moved, "theatre_id", "left").select(
        "theatre_id",
        F.col("opening_budget").cast(MONEY).alias("opening_budget"),
        (F.col("opening_budget") + F.coalesce(F.col("_moved"), F.lit(0))).cast(MONEY).alias("closing_budget"),
    )
