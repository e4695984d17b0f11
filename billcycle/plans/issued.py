"""After an invoice run: marking what it billed, and checking what was issued.

An installment is billed again by the next run unless it carries the id of
the invoice it went onto. `mark_invoiced_installments` closes a run by
setting that id; `issued_invoice_audit` finds installments for which the
ledger and the issued invoices disagree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.functions.money import money
from billcycle.plans.installments import installment_rows
from billcycle.sources.tables import BillingTables


def mark_invoiced_installments(t: BillingTables, runs: DataFrame, issued: DataFrame) -> DataFrame:
    """The installment table as it stands after `runs`, one row for each of
    its rows. Billed installments get invoice status I and, where they have no
    invoice id yet, that of their account's new invoice.

    New ids follow the highest one in use, in the ledger or in `issued`, at
    the distance of the account's own id from the lowest account id. So
    accounts never share one, and a repeated task gives the same ids.
    """
    schedules = t.item_schedules
    billed = (
        installment_rows(t, runs)
        .groupBy(F.col("schedule_id").alias("billed_id"))
        .agg(F.min("account_id").alias("billed_account_id"))
    )
    used = schedules.select("first_invoice_id").unionByName(issued.select(F.col("invoice_id").alias("first_invoice_id")))
    last_used = F.coalesce(used.select(F.max("first_invoice_id")).scalar(), F.lit(0))
    lowest = schedules.select(F.min("account_id")).scalar()
    new_id = last_used + 1 + F.col("billed_account_id") - lowest
    is_billed = F.col("billed_id").isNotNull()
    changed = {
        "invoice_status": F.when(is_billed, F.lit("I")).otherwise(F.col("invoice_status")),
        "first_invoice_id": F.coalesce("first_invoice_id", F.when(is_billed, new_id)),
    }
    return (
        schedules.join(billed, schedules["schedule_id"] == billed["billed_id"], "left")
        .withColumns(changed)
        .select(*schedules.columns)
    )


def issued_invoice_audit(t: BillingTables, issued: DataFrame) -> DataFrame:
    """Installments billed on several invoices (`billed_again`), billed but
    without an invoice id in the ledger (`not_marked`), or with the id of an
    invoice that does not list them (`not_issued`).

    Installment rows with one schedule_id are copies of one installment. All
    but the earliest invoice of an installment count as `excess_amount`.
    """
    marked = t.item_schedules.groupBy(F.col("schedule_id").alias("marked_schedule_id")).agg(
        F.max("first_invoice_id").alias("marked_invoice_id")
    )
    per_invoice = issued.groupBy("schedule_id", "invoice_id").agg(
        F.sum("invoice_amount").alias("amount"), F.min("invoice_date").alias("dated")
    )
    # NULL dates sort after all others
    age = F.struct(F.col("dated").isNull().alias("undated"), "dated", "invoice_id")
    billed = per_invoice.groupBy("schedule_id").agg(
        F.count("*").alias("invoice_count"),
        F.sum("amount").alias("billed"),
        F.min_by(F.struct("amount"), age)["amount"].alias("first_billed"),
        F.collect_set("invoice_id").alias("invoice_ids"),
    )
    zero = F.lit(0).cast("decimal(19,4)")
    lines = F.coalesce("invoice_count", F.lit(0).cast("bigint"))
    amount = F.coalesce("billed", zero)
    listed = F.coalesce(F.array_contains("invoice_ids", F.col("marked_invoice_id")), F.lit(False))
    return (
        marked.join(billed, marked["marked_schedule_id"] == billed["schedule_id"], "full")
        .select(
            F.coalesce("schedule_id", "marked_schedule_id").alias("schedule_id"),
            "marked_invoice_id",
            lines.alias("invoice_count"),
            money(amount).alias("billed_amount"),
            money(amount - F.coalesce("first_billed", zero)).alias("excess_amount"),
            (lines > 1).alias("billed_again"),
            ((lines > 0) & F.col("marked_invoice_id").isNull()).alias("not_marked"),
            (F.col("marked_invoice_id").isNotNull() & ~listed).alias("not_issued"),
        )
        .where("billed_again or not_marked or not_issued")
    )
