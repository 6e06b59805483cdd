"""A schedule without clashes: which booked runs each venue admits.

A venue takes runs in order of their start and refuses one that shares a day
with a run it has taken.  Of the runs that start on one day only the first in
order can be taken, so each venue comes down to one candidate per start day,
however many runs were booked there.  The walk over those candidates needs to
remember a single run: the one that holds the venue at the moment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What orders the runs of a venue.
ORDER = ["date_start", "company_id", "show_id", "date_end", "travel_cost", "staging_cost", "daily_fee"]


def admit_runs(bookings: DataFrame) -> DataFrame:
    """``bookings`` with ``admitted`` and, for refused runs, the run in their way.

    The columns ``blocker_company_id``, ``blocker_show_id`` and
    ``blocker_date_end`` name the admitted run that plays at the venue on the
    refused run's first day.  Both end days of a run count.  ``bookings`` holds
    valid runs, none twice.
    """
    run = F.struct(*ORDER)
    candidates = bookings.groupBy("host_id", "date_start").agg(F.min(run).alias("run"))
    by_venue = candidates.groupBy("host_id").agg(F.sort_array(F.collect_list("run")).alias("runs"))

    def next_holder(held, run):
        holder = F.element_at(held, -1)
        return F.concat(held, F.array(F.when(run["date_start"] > holder["date_end"], run).otherwise(holder)))

    # Holder of the venue on each start day; the first candidate is always taken.
    held = F.aggregate(F.slice("runs", 2, F.size("runs")), F.slice("runs", 1, 1), next_holder)
    holders = by_venue.select("host_id", F.explode(F.arrays_zip("runs", held.alias("held"))).alias("at")).select(
        "host_id", F.col("at.runs.date_start").alias("date_start"), F.col("at.held").alias("holder")
    )
    admitted = run.eqNullSafe(F.col("holder"))
    blocker = {
        f"blocker_{name}": F.when(~F.col("admitted"), F.col(f"holder.{name}")) for name in ("company_id", "show_id", "date_end")
    }
    return bookings.join(holders, ["host_id", "date_start"]).withColumn("admitted", admitted).withColumns(blocker).drop("holder")
