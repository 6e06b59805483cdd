"""encore: settlement and analytics for networks of touring theatres, on Spark.

Theatres host shows that other theatres perform. From the raw tables of
venues, shows, bookings, ticket classes, sponsor pledges and a live ticket
sales feed, the library expands runs into performance days, reprices tickets
by occupancy and time to the event, posts travel, staging, fees, ticket
revenue and sponsor money to a numbered ledger with running balances, audits
the inputs and reports on the result.  Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the cluster.
"""

from encore.functions.horizon import Horizon

__all__ = ["Horizon"]
