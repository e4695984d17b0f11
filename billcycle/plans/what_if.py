"""What-if on the pending-cancellation switch.

Per account, the invoice with the switch at 0, at 1 and at 2: 1 also bills
terms pending cancellation in the rules that test the switch, and any value
but 0 and 1 empties those rules. The lines of the others are the same each
time, so two runs per account, for 0 and 1, give all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.functions.money import money
from billcycle.operators.runs import InvoiceParams, packed_runs
from billcycle.plans.invoice import invoice_lines
from billcycle.sources.tables import BillingTables

SWITCH_VALUES = (0, 1, 2)
#: Rules that test the switch.
SWITCHED_RULES = ("R01", "R05", "R07", "R09")


def pending_cancel_what_if(t: BillingTables, params: InvoiceParams) -> DataFrame:
    sets = [params.with_switch(v) for v in SWITCH_VALUES[:2]]
    runs = packed_runs(t.billing_accounts, sets)
    lines = invoice_lines(t, runs)
    aggs = []
    for v in SWITCH_VALUES:
        in_set = F.col("run_period") == v if v < 2 else (F.col("run_period") == 0) & ~F.col("rule_id").isin(*SWITCHED_RULES)
        aggs.append(F.count(F.when(in_set, 1)).alias(f"lines_{v}"))
        aggs.append(money(F.sum(F.when(in_set, F.col("invoice_amount")))).alias(f"total_{v}"))
    per_account = lines.groupBy("run_account_id").agg(*aggs)
    accounts = t.billing_accounts.select("account_id").distinct()
    zero = F.lit(0).cast("decimal(19,4)")
    joined = accounts.join(per_account, accounts["account_id"] == per_account["run_account_id"], "left")
    return joined.select(
        "account_id",
        *[F.coalesce(f"lines_{v}", F.lit(0)).cast("bigint").alias(f"lines_{v}") for v in SWITCH_VALUES],
        *[F.coalesce(f"total_{v}", zero).alias(f"total_{v}") for v in SWITCH_VALUES],
    )
