"""Audits of the inputs: keys, references, clashes and the sales feed.

Parquet enforces no constraints, so each constraint of the data model is an
audit returning its offenders.  Every audit aggregates before it joins, so
no key, however hot, is gathered into one task: repeated keys are counted
with two partial aggregations, references are reduced to distinct child ids
before the anti-join, and overlapping runs are found by meeting each run's
days with the *starts* of other runs, so each clashing pair is produced
exactly once and no all-pairs product of a host's or show's runs is formed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from encore.functions.dates import utc_day


def key_violations(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys carried by two or more rows, or containing a null.

    ``n_rows`` counts the rows carrying the key, exact repeats included;
    ``n_distinct`` counts the distinct rows among them.  Nulls group
    together; values are compared exactly.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*key).agg(
        F.sum("_copies").cast("long").alias("n_rows"), F.count(F.lit(1)).cast("long").alias("n_distinct")
    )
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return per_key.where((F.col("n_rows") > 1) | has_null)


def repeated_sales(sales: DataFrame) -> DataFrame:
    """Sale ids delivered more than once, and whether the copies disagree.

    ``conflicting`` is true when copies differ in a column other than
    ``received_at``, nulls comparing equal.
    """
    other = [c for c in sales.columns if c not in ("sale_id", "received_at")]
    per_arrival = sales.groupBy("sale_id", "received_at").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.min(c).alias(f"_min_{c}") for c in other],
        *[F.max(c).alias(f"_max_{c}") for c in other],
        *[F.count(c).alias(f"_cnt_{c}") for c in other],
    )
    per_sale = per_arrival.groupBy("sale_id").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_received"),
        *[F.min(f"_min_{c}").alias(f"_min_{c}") for c in other],
        *[F.max(f"_max_{c}").alias(f"_max_{c}") for c in other],
        *[F.sum(f"_cnt_{c}").alias(f"_cnt_{c}") for c in other],
    )
    differs = [
        (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | ((F.col(f"_cnt_{c}") > 0) & (F.col(f"_cnt_{c}") < F.col("n_rows")))
        for c in other
    ]
    conflicting = F.coalesce(reduce(lambda a, b: a | b, differs), F.lit(False))
    return per_sale.where(F.col("n_rows") > 1).select("sale_id", "n_rows", "n_received", conflicting.alias("conflicting"))


# (reference name, child table, child column, parent table)
REFERENCES = [
    ("tickets_show", "tickets", "show_id", "shows"),
    ("sponsors_theatre", "sponsors", "theatre_id", "theatres"),
    ("productions_theatre", "productions", "theatre_id", "theatres"),
    ("productions_show", "productions", "show_id", "shows"),
    ("bookings_company", "bookings", "company_id", "theatres"),
    ("bookings_show", "bookings", "show_id", "shows"),
    ("bookings_host", "bookings", "host_id", "theatres"),
]
PARENT_KEYS = {"theatres": "theatre_id", "shows": "show_id"}


def orphan_rows(raw) -> DataFrame:
    """Per reference, non-null child ids that name no parent, with their row counts.

    ``raw`` gives the raw tables by name (``raw.get(name)``).
    """
    parents = {
        name: raw.get(name).select(F.col(col).alias("missing_id")).where(F.col("missing_id").isNotNull()).distinct()
        for name, col in PARENT_KEYS.items()
    }
    parts = []
    for ref, child, col, parent in REFERENCES:
        ids = (
            raw.get(child)
            .select(F.col(col).alias("missing_id"))
            .where(F.col("missing_id").isNotNull())
            .groupBy("missing_id")
            .agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
        )
        parts.append(ids.join(parents[parent], "missing_id", "left_anti").select(F.lit(ref).alias("reference"), "missing_id", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


BOOKING_FIELDS = ["host_id", "company_id", "show_id", "date_start", "date_end", "travel_cost", "staging_cost", "daily_fee"]


def booking_overlaps(bookings: DataFrame, by: str) -> DataFrame:
    """Unordered pairs of distinct bookings sharing ``by`` whose runs share a day.

    A pair is found on the day the later run starts: one side's days meet
    the other side's start.  When both start on the same day the pair is
    kept once, in key order.  Side ``a`` is the booking smaller in the
    remaining fields.
    """
    rest = [c for c in BOOKING_FIELDS if c != by]
    valid = bookings.where(
        F.col("date_start").isNotNull() & F.col("date_end").isNotNull() & (F.col("date_end") >= F.col("date_start"))
    ).select(by, F.struct(*rest).alias("bk"))
    days = valid.select(by, F.col("bk").alias("x"), F.explode(F.sequence("bk.date_start", "bk.date_end")).alias("_day"))
    starts = valid.select(by, F.col("bk").alias("y"), F.col("bk.date_start").alias("_day"))
    pairs = days.join(starts, [by, "_day"]).where(
        (F.col("x.date_start") < F.col("y.date_start"))
        | ((F.col("x.date_start") == F.col("y.date_start")) & (F.col("x") < F.col("y")))
    )
    a = F.when(F.col("x") < F.col("y"), F.col("x")).otherwise(F.col("y"))
    b = F.when(F.col("x") < F.col("y"), F.col("y")).otherwise(F.col("x"))
    out = pairs.select(by, a.alias("a"), b.alias("b"))
    shared = F.datediff(F.least("a.date_end", "b.date_end"), F.greatest("a.date_start", "b.date_start")) + 1
    keep = [c for c in rest if c in ("host_id", "company_id", "show_id", "date_start", "date_end")]
    return out.select(
        by,
        *[F.col(f"a.{c}").alias(f"a_{c}") for c in keep],
        *[F.col(f"b.{c}").alias(f"b_{c}") for c in keep],
        F.greatest("a.date_start", "b.date_start").alias("first_shared_day"),
        shared.cast("int").alias("shared_days"),
    )


def runs_without_production(bookings: DataFrame, productions: DataFrame) -> DataFrame:
    """Valid bookings whose company is not recorded as a producer of the show."""
    producers = productions.select(F.col("theatre_id").alias("company_id"), "show_id").distinct()
    return bookings.join(producers, ["company_id", "show_id"], "left_anti").select(
        "host_id", "company_id", "show_id", "date_start", "date_end"
    )


def unmatched_sales(sales: DataFrame, tickets: DataFrame, performances: DataFrame, horizon) -> DataFrame:
    """Sales settlement cannot count, with the first reason that applies.

    The reason depends on a sale's ticket and day alone, so it is found once for
    each ticket and day that sold.  Sales meet it by both, which spreads a show
    with very many sales over its days instead of gathering it in one task.
    """
    key = ["show_id", "ticket_date", "day"]
    dated = sales.withColumn("day", utc_day("ts")).select("sale_id", *key, "quantity")
    inside = F.col("day").between(F.lit(horizon.start), F.lit(horizon.end))
    known = tickets.select("show_id", "ticket_date", F.lit(True).alias("_ticket"))
    playing = performances.select("show_id", "day").distinct().withColumn("_plays", F.lit(True))
    sold = dated.select(*key).distinct().join(known, ["show_id", "ticket_date"], "left").join(playing, ["show_id", "day"], "left")
    reason = (
        F.when(~inside, F.lit("outside_horizon"))
        .when(F.col("_ticket").isNull(), F.lit("no_ticket"))
        .when(F.col("_plays").isNull(), F.lit("not_playing"))
    )
    found = sold.select(*[F.col(c).alias(f"_{c}") for c in key], reason.alias("reason")).where(F.col("reason").isNotNull())
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key])
    return dated.join(found, same).select("sale_id", *key, "quantity", "reason")


def late_sales(raw_sales: DataFrame, lateness_seconds: int = 86400, bucket_seconds: int = 3600) -> DataFrame:
    """Rows that arrive behind the event-time watermark.

    A row's watermark is the greatest ``ts`` among rows received strictly
    earlier, minus the lateness.  The running maximum over arrival order is
    built in three levels so no task sees more than one second of arrivals:
    the maximum per bucket (``bucket_seconds`` of ``received_at``) carried
    forward over the bucket table (one row per bucket, bounded by the feed's
    time span); within a bucket, the maximum per arrival second carried
    forward over that bucket's seconds; within a second, a window over its
    own rows.  A burst of arrivals in one hour is thus spread over its
    seconds.
    """
    micros = F.unix_micros("received_at")
    rows = raw_sales.select(
        "sale_id",
        "show_id",
        "ts",
        "received_at",
        F.floor(micros / (bucket_seconds * 1_000_000)).alias("_bucket"),
        F.floor(micros / 1_000_000).alias("_second"),
        micros.alias("_recv"),
    )
    buckets = rows.groupBy("_bucket").agg(F.max("ts").alias("_bucket_max"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("_bucket", F.max("_bucket_max").over(before).alias("_carried"))
    seconds = rows.groupBy("_bucket", "_second").agg(F.max("ts").alias("_second_max"))
    in_bucket = Window.partitionBy("_bucket").orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    carried_seconds = seconds.select("_bucket", "_second", F.max("_second_max").over(in_bucket).alias("_carried_second"))
    within = Window.partitionBy("_second").orderBy("_recv").rangeBetween(Window.unboundedPreceding, -1)
    rows = (
        rows.withColumn("_inside", F.max("ts").over(within))
        .join(carried_seconds, ["_bucket", "_second"], "left")
        .join(carried, "_bucket", "left")
    )
    highest = F.greatest(F.col("_carried"), F.col("_carried_second"), F.col("_inside"))
    watermark = highest - F.make_dt_interval(secs=F.lit(lateness_seconds))
    return (
        rows.withColumn("watermark", watermark)
        .where(F.col("ts") < F.col("watermark"))
        .select("sale_id", "show_id", "ts", "received_at", "watermark")
    )
