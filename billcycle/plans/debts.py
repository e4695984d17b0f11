"""What accounts owed and when, and which payment covered which installment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billcycle.functions.money import money
from billcycle.operators.running import month_of, running_total
from billcycle.sources.tables import BillingTables

#: Comes after every month and after rows without one.
_AFTER_ALL = "9999-12-31"


def due_amounts(t: BillingTables) -> DataFrame:
    """Each installment's amount due, before payments: scheduled less
    redistributed, written off and credited. Rows with one id are copies."""
    due = F.col("schedule_amount") - F.col("redistributed_amount") - F.col("written_off_amount") - F.col("closed_to_credit_amount")
    rows = t.item_schedules.select("schedule_id", "account_id", "installment_date", due.alias("amount"))
    return rows.dropDuplicates(["schedule_id"]).where("amount is not null")


def oldest_debt_first(t: BillingTables) -> DataFrame:
    """Payments applied to their account's installments, oldest first: one row
    for every payment and installment that it covers, in part or in full. A
    payment's unspent rest has no `schedule_id`, an installment's uncovered
    rest no `payment_id`.

    Both are laid end to end along one line of money per account; who covers
    what is where they overlap. What is missing on one side is filled up by a
    nameless last entry. Each month's installments meet only the payments that
    reach into their stretch of the line, in one sorted pass.
    """
    debts = due_amounts(t).where("amount > 0").select(
        "account_id", "amount", month_of("installment_date").alias("month"), F.col("installment_date").alias("time"), F.col("schedule_id").alias("id")
    )
    reversed_ = t.payment_reversals.select("payment_id")
    paid = t.payments.where("payment_amount > 0 and initial_account_id is not null").join(reversed_, "payment_id", "left_anti")
    paid = paid.select(
        F.col("initial_account_id").alias("account_id"),
        F.col("payment_amount").alias("amount"),
        month_of("received_at").alias("month"),
        F.col("received_at").alias("time"),
        F.col("payment_id").alias("id"),
    )
    totals = debts.select("account_id", F.col("amount").alias("owed")).unionByName(
        paid.select("account_id", (-F.col("amount")).alias("owed"))
    )
    totals = totals.groupBy("account_id").agg(F.sum("owed").alias("owed"))

    def rest(amount: Column) -> DataFrame:
        return totals.select(
            "account_id",
            amount.alias("amount"),
            F.lit(_AFTER_ALL).cast("date").alias("month"),
            F.lit(None).cast("timestamp_ntz").alias("time"),
            F.lit(None).cast("bigint").alias("id"),
        ).where("amount > 0")

    order = [F.col("time").asc_nulls_last(), "id"]
    debts = running_total(debts.unionByName(rest(-F.col("owed"))), "amount", order, "end")
    paid = running_total(paid.unionByName(rest(F.col("owed"))), "amount", order, "end")
    stretches = debts.groupBy("account_id", "month").agg(
        F.min(F.col("end") - F.col("amount")).alias("low"), F.max("end").alias("high")
    )
    pieces = paid.select("account_id", "id", (F.col("end") - F.col("amount")).alias("start"), "end").join(stretches, "account_id")
    pieces = pieces.where("start < high and end > low").select(
        "account_id", "month", "low", F.least("end", "high").alias("end"), F.struct("id").alias("payment"), F.lit(None).alias("debt")
    )
    owed = debts.join(stretches, ["account_id", "month"]).select(
        "account_id", "month", "low", "end", F.lit(None).alias("payment"), F.struct("id").alias("debt")
    )
    # from the end backwards, the last payment and installment seen are those that reach over a row's stretch
    backwards = Window.partitionBy("account_id", "month").orderBy(F.desc("end"))
    seen = backwards.rowsBetween(Window.unboundedPreceding, 0)
    return (
        pieces.unionByName(owed)
        .select(
            "account_id",
            F.last("payment", ignorenulls=True).over(seen)["id"].alias("payment_id"),
            F.last("debt", ignorenulls=True).over(seen)["id"].alias("schedule_id"),
            money(F.col("end") - F.coalesce(F.lead("end").over(backwards), "low")).alias("covered_amount"),
        )
        .where("covered_amount > 0")
    )


def overdue_spells(t: BillingTables) -> DataFrame:
    """Unbroken periods in which an account owed money: installments due so far
    less payments received, reversed ones excepted from their reversal on.
    `spell_end` is null for an account that still owes."""
    payments = t.payments.where("payment_amount is not null and received_at is not null")
    reversals = t.payment_reversals.groupBy("payment_id").agg(F.min("created_at").alias("reversed_at"))
    account = F.col("initial_account_id").alias("account_id")
    changes = (
        due_amounts(t)
        .select("account_id", F.col("installment_date").alias("time"), "amount")
        .unionByName(payments.select(account, F.col("received_at").alias("time"), (-F.col("payment_amount")).alias("amount")))
        .unionByName(
            payments.join(reversals, "payment_id").select(
                account, F.col("reversed_at").alias("time"), F.col("payment_amount").alias("amount")
            )
        )
        .where("account_id is not null and time is not null")
    )
    instants = changes.groupBy("account_id", "time").agg(F.sum("amount").alias("change")).withColumn("month", month_of("time"))
    owed = running_total(instants, "change", ["time"], "owed")
    before = F.col("owed") - F.col("change")
    owed = owed.withColumn("rises", ((before <= 0) & (F.col("owed") > 0)).cast("bigint"))
    owed = owed.where((before > 0) | (F.col("owed") > 0))
    return (
        running_total(owed, "rises", ["time"], "spell")
        .groupBy("account_id", "spell")
        .agg(
            F.min("time").alias("spell_start"),
            F.max(F.when(F.col("owed") <= 0, F.col("time"))).alias("spell_end"),
            money(F.max("owed")).alias("highest_owed"),
        )
        .drop("spell")
    )
