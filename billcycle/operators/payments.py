"""Payment adjustments for carried-over installments.

An old installment carried onto the next invoice is reduced by the payment
allocations that were transferred out of it, or reversed, during the
period. Payment events use the half-open window [L, I), unlike installments,
whose due dates fall in (L, I].

- A transfer is an allocation of the run's account that expired in the
  window with reason TROU and names, in `transferred_from_id`, the
  allocation it replaced. The replaced allocations (type IS, any account)
  are the transferred ones.
- A reversal is a payment reversal created in the window for a payment first
  allocated to the run's account. An allocation counts as reversed when its
  payment id is one of those payments **and**, independently, its GUID is
  one of those reversals' GUIDs (compared ignoring case and trailing
  spaces; NULL never matches).

Both id sets are made distinct per run before they are joined, so a source
named twice, or a reversal delivered twice, is still counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import norm_code
from billcycle.functions.money import money
from billcycle.operators.predicates import (
    activity_in_period,
    installment_allocation,
    transferred_out,
)
from billcycle.operators.runs import RUN_KEY, activity_envelope, join_runs
from billcycle.sources.tables import BillingTables

_ALLOCATION_OUT = ("allocation_id", "destination_id", "amount")


def transferred_allocations(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Installment allocations that each run's account transferred out in the
    period: one row per (run, allocation)."""
    pa = t.payment_allocations
    expiring = pa.where(activity_envelope(runs, F.col("expired_at")))
    out = expiring.where(transferred_out(F.col("expiration_reason")) & F.col("transferred_from_id").isNotNull())
    out = out.select("account_id", "expired_at", "transferred_from_id")
    transfers = join_runs(out, runs, "account_id").where(activity_in_period(F.col("expired_at")))
    named = transfers.select(*RUN_KEY, F.col("transferred_from_id").alias("source_allocation_id")).distinct()
    sources = pa.where(installment_allocation(F.col("allocation_type"))).select(*_ALLOCATION_OUT)
    return named.join(sources, named["source_allocation_id"] == sources["allocation_id"]).select(
        *RUN_KEY, *_ALLOCATION_OUT
    )


def transferred_amounts(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Per run and destination, the total transferred out in the period."""
    return (
        transferred_allocations(t, runs)
        .groupBy(*RUN_KEY, "destination_id")
        .agg(money(F.sum("amount")).alias("transferred_amount"))
    )


def period_payment_reversals(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Distinct (run, payment, GUID) of reversals created in the period for
    payments first allocated to the run's account. GUIDs are given in their
    canonical spelling (upper case, no trailing spaces)."""
    p = t.payments.select("payment_id", "initial_account_id")
    r = t.payment_reversals.where(activity_envelope(runs, F.col("created_at"))).select(
        F.col("payment_id").alias("reversed_payment_id"),
        norm_code("transaction_guid").alias("transaction_guid"),
        F.col("created_at"),
    )
    undone = p.join(r, p["payment_id"] == r["reversed_payment_id"])
    hits = join_runs(undone, runs, "initial_account_id").where(activity_in_period(F.col("created_at")))
    return hits.select(*RUN_KEY, "payment_id", "transaction_guid").distinct()


def reversed_allocations(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Allocations (any account, any type) whose payment is reversed in the
    period and whose GUID is among the period's reversal GUIDs."""
    ppr = period_payment_reversals(t, runs)
    paid = ppr.select(*RUN_KEY, F.col("payment_id").alias("reversed_payment_id")).distinct()
    guids = (
        ppr.where(F.col("transaction_guid").isNotNull())
        .select(*RUN_KEY, F.col("transaction_guid").alias("reversed_guid"))
        .distinct()
    )
    pa = t.payment_allocations.select(
        "allocation_id",
        "payment_id",
        "destination_id",
        "amount",
        norm_code("transaction_guid").alias("allocation_guid"),
    )
    by_payment = paid.join(pa, paid["reversed_payment_id"] == pa["payment_id"])
    by_guid = by_payment.join(
        guids,
        (by_payment["run_account_id"] == guids["run_account_id"])
        & (by_payment["run_period"] == guids["run_period"])
        & (by_payment["allocation_guid"] == guids["reversed_guid"]),
        "left_semi",
    )
    return by_guid.select(*RUN_KEY, *_ALLOCATION_OUT)


def reversed_amounts(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Per run and destination, the total reversed in the period."""
    return (
        reversed_allocations(t, runs)
        .groupBy(*RUN_KEY, "destination_id")
        .agg(money(F.sum("amount")).alias("reversed_amount"))
    )


def payment_adjustments(t: BillingTables, runs: DataFrame) -> DataFrame:
    """Per run and destination installment: amount transferred out and amount
    reversed in the period, 0 where absent or NULL.

    The two totals are stacked and summed per key rather than joined, so a
    destination present on one side only costs no outer join.
    """
    tf = transferred_amounts(t, runs).select(
        *RUN_KEY, "destination_id", "transferred_amount", F.lit(None).cast("decimal(19,4)").alias("reversed_amount")
    )
    rv = reversed_amounts(t, runs).select(
        *RUN_KEY, "destination_id", F.lit(None).cast("decimal(19,4)").alias("transferred_amount"), "reversed_amount"
    )
    zero = F.lit(0).cast("decimal(19,4)")
    return (
        tf.unionByName(rv)
        .where(F.col("destination_id").isNotNull())
        .groupBy(*RUN_KEY, "destination_id")
        .agg(
            F.coalesce(money(F.sum("transferred_amount")), zero).alias("transferred_amount"),
            F.coalesce(money(F.sum("reversed_amount")), zero).alias("reversed_amount"),
        )
    )
