"""The service-charge line (R00) that opens each invoice.

One flat fee per run whose account exists and whose fee is above zero. The
fee is given in whole currency units; both amounts equal it, and the line is
effective at the time the run is made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.operators.runs import RUN_KEY, each_period, known_runs
from billcycle.sources.tables import BillingTables

FEE_REFERENCE = "18-999999999999999999"


def service_charge_rows(t: BillingTables, runs: DataFrame) -> DataFrame:
    fee = F.col("service_charge").cast("decimal(19,4)")
    return (
        each_period(known_runs(runs, t.billing_accounts))
        .where(F.col("service_charge") > 0)
        .select(
            *RUN_KEY,
            F.col("run_account_id").alias("account_id"),
            F.lit("Z").alias("line_type"),
            F.lit(None).cast("bigint").alias("policy_term_id"),
            F.lit("Z").alias("policy_reference"),
            F.lit("CH").alias("receivable_type"),
            F.lit("S").alias("transaction_type"),
            F.lit(FEE_REFERENCE).alias("transaction_reference"),
            fee.alias("transaction_amount"),
            fee.alias("invoice_amount"),
            F.col("run_ts").alias("effective_date"),
            F.col("service_charge"),
        )
    )


def service_charge_line(t: BillingTables, runs: DataFrame) -> DataFrame:
    return service_charge_rows(t, runs).select(
        "account_id",
        "line_type",
        "policy_term_id",
        "policy_reference",
        "receivable_type",
        "transaction_type",
        "transaction_reference",
        "transaction_amount",
        "invoice_amount",
        "effective_date",
    )
