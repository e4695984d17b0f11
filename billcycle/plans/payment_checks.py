"""Where transferred money came from, and payments that were probably made twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billcycle.sinks.delivery import kept
from billcycle.sources.tables import BillingTables

_WEEK = 7 * 86_400


def payment_origin_chains(t: BillingTables) -> DataFrame:
    """For every payment allocation, the allocation at the start of its chain of
    transfers, that one's account and the number of transfers.

    Every round replaces each allocation's link by its target's link, which
    doubles the distance that links span: chains of a million transfers take
    twenty rounds. When a round brings no link to an origin, those left run in
    circles and have none.
    """
    allocations = t.payment_allocations.select("allocation_id", "account_id", "transferred_from_id")
    ids = allocations.select(F.col("allocation_id").alias("end"))
    links = allocations.select("allocation_id", F.col("transferred_from_id").alias("end"), F.lit(1).cast("bigint").alias("transfers"))
    links = kept(links.where("end is not null").join(ids, "end", "left_semi"), "transfers")
    left = None
    while True:
        onward = links.select(
            F.col("allocation_id").alias("end"), F.col("end").alias("next"), F.col("transfers").alias("more")
        )
        step = links.join(onward, "end", "left")
        links = kept(
            step.select(
                "allocation_id",
                F.coalesce("next", "end").alias("end"),
                (F.col("transfers") + F.coalesce("more", F.lit(0))).alias("transfers"),
                F.col("next").isNotNull().alias("goes_on"),
            ),
            "transfers",
        )
        going = links.where("goes_on").count()
        if going in (0, left):
            break
        left = going
    origins = allocations.select(
        F.col("allocation_id").alias("end"), F.col("account_id").alias("origin_account_id"), F.col("transferred_from_id").isNotNull().alias("source_missing")
    )
    moved = links.where("not goes_on").join(origins, "end").select(
        "allocation_id", F.col("end").alias("origin_id"), "origin_account_id", "transfers", "source_missing", F.lit(False).alias("in_circle")
    )
    nothing = F.lit(None).cast("bigint")
    circles = links.where("goes_on").select(
        "allocation_id",
        nothing.alias("origin_id"),
        nothing.alias("origin_account_id"),
        nothing.alias("transfers"),
        F.lit(False).alias("source_missing"),
        F.lit(True).alias("in_circle"),
    )
    first = allocations.join(links.select("allocation_id"), "allocation_id", "left_anti").select(
        "allocation_id",
        F.col("allocation_id").alias("origin_id"),
        F.col("account_id").alias("origin_account_id"),
        F.lit(0).cast("bigint").alias("transfers"),
        F.col("transferred_from_id").isNotNull().alias("source_missing"),
        F.lit(False).alias("in_circle"),
    )
    return first.unionByName(moved).unionByName(circles)


def suspected_double_payments(t: BillingTables) -> DataFrame:
    """Payments of the same amount for the same account as one received up to
    seven days earlier that was not reversed by then, with the latest such one.

    Of payments never reversed only the one just before can be the latest, so
    a single sorted pass finds it. The few reversed ones are joined by week,
    each under its own week and the next.
    """
    reversals = t.payment_reversals.groupBy("payment_id").agg(F.min("created_at").alias("reversed_at"))
    paid = t.payments.where("initial_account_id is not null and received_at is not null and payment_amount > 0")
    paid = paid.join(reversals, "payment_id", "left").select(
        "payment_id", F.col("initial_account_id").alias("account_id"), "payment_amount", "received_at", "reversed_at"
    )
    own = F.struct("received_at", "payment_id")
    before = Window.partitionBy("account_id", "payment_amount").orderBy("received_at", "payment_id")
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    lasting = F.last(F.when(F.col("reversed_at").isNull(), own), ignorenulls=True).over(before)
    week = F.floor(F.unix_seconds(F.col("received_at").cast("timestamp")) / _WEEK)
    later = paid.select("payment_id", "account_id", "payment_amount", "received_at", lasting.alias("lasting"), week.alias("week"))
    undone = paid.where("reversed_at is not null").select(
        "account_id", "payment_amount", F.explode(F.array(week, week + 1)).alias("week"), own.alias("earlier"), "reversed_at"
    )
    in_time = F.col("earlier.received_at") + F.expr("interval 7 days") >= F.col("received_at")
    pairs = later.join(undone, ["account_id", "payment_amount", "week"]).where(
        (F.col("earlier") < own) & in_time & (F.col("reversed_at") > F.col("received_at"))
    )
    pairs = pairs.groupBy("payment_id").agg(F.max("earlier").alias("undone"))
    found = later.join(pairs, "payment_id", "left").withColumn("earlier", F.greatest("lasting", "undone"))
    return found.where(in_time).select(
        "payment_id", "account_id", "payment_amount", "received_at", F.col("earlier.payment_id").alias("earlier_payment_id")
    )
