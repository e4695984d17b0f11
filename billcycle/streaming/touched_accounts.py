"""Which accounts new ledger rows can change, and the part of the ledger that
those accounts' invoice lines are worked out from.

Both follow the joins of the billing rules by their keys. They may name an
account or a row too many, which costs some work, but never one too few.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.sources.tables import BillingTables


def _ids(df: DataFrame, column: str, name: str) -> DataFrame:
    return df.select(F.col(column).alias(name)).where(F.col(name).isNotNull())


def _all(*parts: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, parts).distinct()


def touched_accounts(t: BillingTables, new: dict[str, DataFrame]) -> DataFrame:
    """`account_id` of every account whose lines may differ because the rows
    `new` (by table; already part of `t` too) have arrived."""

    def arrived(table: str) -> DataFrame:
        return new[table] if table in new else getattr(t, table).where("false")

    written_off = _all(
        _ids(arrived("write_offs"), "write_off_id", "write_off_id"),
        _ids(arrived("write_off_reversals"), "write_off_id", "write_off_id"),
    )
    write_offs = t.write_offs.join(written_off, "write_off_id", "left_semi")
    sources = _ids(write_offs, "source_id", "source_id").distinct()
    schedules = t.item_schedules.join(sources, F.col("schedule_id") == sources["source_id"], "left_semi")
    # open balances and codes belong to an item, whichever of its installments is new
    items = _all(
        _ids(arrived("bill_items"), "item_id", "item_id"),
        _ids(arrived("item_schedules"), "item_id", "item_id"),
        _ids(schedules, "item_id", "item_id"),
    )
    installments = t.item_schedules.join(items, "item_id", "left_semi")
    paid_into = _ids(installments, "schedule_id", "destination_id").distinct()
    payments = _all(
        _ids(arrived("payment_allocations"), "payment_id", "payment_id"),
        _ids(arrived("payment_reversals"), "payment_id", "payment_id"),
    )
    replaced = _ids(arrived("payment_allocations"), "allocation_id", "transferred_from_id").distinct()
    account = "account_id"
    return _all(
        *[_ids(rows, account, account) for name, rows in new.items() if account in rows.columns],
        _ids(write_offs, account, account),
        _ids(t.bill_items.join(items, "item_id", "left_semi"), account, account),
        _ids(t.credit_allocations.join(items, "item_id", "left_semi"), account, account),
        _ids(t.credit_allocations.join(paid_into, "destination_id", "left_semi"), account, account),
        _ids(t.charges.join(sources, F.col("charge_id") == sources["source_id"], "left_semi"), account, account),
        _ids(t.payments.join(payments, "payment_id", "left_semi"), "initial_account_id", account),
        _ids(t.payment_allocations.join(replaced, "transferred_from_id", "left_semi"), account, account),
    )


def ledger_of(t: BillingTables, accounts: DataFrame) -> BillingTables:
    """`t` with only those items, installments and credits that lines of
    `accounts` depend on; the other tables stay whole."""
    credits = t.credit_allocations.join(accounts, "account_id", "left_semi")
    paid_into = _ids(credits, "destination_id", "schedule_id").distinct()
    items = _all(
        _ids(t.bill_items.join(accounts, "account_id", "left_semi"), "item_id", "item_id"),
        _ids(credits, "item_id", "item_id"),
        _ids(t.item_schedules.join(paid_into, "schedule_id", "left_semi"), "item_id", "item_id"),
    )
    # one rule takes its code from the first installment of the whole table
    first = t.item_schedules.select(F.min("schedule_id")).scalar()
    kept = t.item_schedules.join(items.withColumn("is_kept", F.lit(True)), "item_id", "left")
    return t.replace(
        credit_allocations=credits,
        bill_items=t.bill_items.join(items, "item_id", "left_semi"),
        item_schedules=kept.where(F.col("is_kept") | (F.col("schedule_id") == first)),
    )
