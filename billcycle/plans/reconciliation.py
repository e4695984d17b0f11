"""Amounts closed on installments against the payments, credits and write-offs recorded for them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.codes import norm_code
from billcycle.functions.money import money
from billcycle.sources.tables import BillingTables

_KINDS = ("cash", "credit", "write_off")
#: Installments summed in one task, with the details that name them.
_TASK_ROWS = 200_000


def installment_reconciliation(t: BillingTables) -> DataFrame:
    """Installments whose closed amounts differ from their details, with the
    difference for each kind. Ids that only details name have no account.

    Installments and details are stacked and dealt out by installment, so that
    no two of the large tables are joined. Hardly any two rows of a part file
    have the same installment: they are summed only once they are dealt out, to
    more tasks the more installments there are, so that no task holds more.
    """
    zero = F.lit(0).cast("decimal(19,4)")

    def details(rows: DataFrame, id_: str, **amounts: Column) -> DataFrame:
        return rows.where(F.col(id_).isNotNull()).select(
            F.col(id_).alias("schedule_id"), *[money(amounts.get(kind, zero)).alias(kind) for kind in _KINDS]
        )

    closed = F.struct(
        F.col("account_id").cast("bigint").alias("account_id"),
        F.col("closed_to_cash_amount").alias("cash"),
        F.col("closed_to_credit_amount").alias("credit"),
        F.col("written_off_amount").alias("write_off"),
    )
    installments = t.item_schedules.where("schedule_id is not null").select("schedule_id", closed.alias("closed"))
    write_offs = t.write_offs.where(norm_code("source_type") == "IS").select("write_off_id", "source_id", "original_amount")
    stacked = [
        details(_lasting_allocations(t), "destination_id", cash=F.col("amount")),
        details(t.credit_allocations.where(norm_code("allocation_status") == "A"), "destination_id", credit=F.col("amount")),
        details(write_offs, "source_id", write_off=F.col("original_amount")),
        details(t.write_off_reversals.join(write_offs, "write_off_id"), "source_id", write_off=-F.col("amount")),
    ]
    entries = installments.unionByName(reduce(DataFrame.unionByName, stacked), allowMissingColumns=True)
    tasks = max(t.spark.sparkContext.defaultParallelism, t.item_schedules.count() // _TASK_ROWS + 1)
    # an installment delivered twice is one: any of its rows counts
    sums = entries.repartition(tasks, "schedule_id").groupBy("schedule_id").agg(
        F.any_value("closed", F.lit(True)).alias("closed"), *[F.sum(kind).alias(kind) for kind in _KINDS]
    )
    differences = [
        money(F.coalesce(F.col("closed")[kind], zero) - F.coalesce(F.col(kind), zero)).alias(f"{kind}_difference") for kind in _KINDS
    ]
    found = sums.select("schedule_id", F.col("closed.account_id").alias("account_id"), *differences)
    return found.where("cash_difference <> 0 or credit_difference <> 0 or write_off_difference <> 0")


def _lasting_allocations(t: BillingTables) -> DataFrame:
    """Payments to installments that were neither passed on, nor expired, nor reversed."""
    a = t.payment_allocations.withColumn("guid", norm_code("transaction_guid"))
    passed_on = a.where("transferred_from_id <> allocation_id").select(F.col("transferred_from_id").alias("allocation_id"))
    kept = a.where(norm_code("allocation_type") == "IS").where("expired_at is null or transferred_from_id is not null")
    kept = kept.join(passed_on, "allocation_id", "left_anti")
    payments = t.payment_reversals.select("payment_id", F.lit(True).alias("is_paid_back")).distinct()
    guids = t.payment_reversals.select(norm_code("transaction_guid").alias("guid"), F.lit(True).alias("is_guid_reversed")).distinct()
    kept = kept.join(payments, "payment_id", "left").join(guids, "guid", "left")
    return kept.where("is_paid_back is null or is_guid_reversed is null")
