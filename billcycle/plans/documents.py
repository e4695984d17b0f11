"""Invoice documents: each invoice line as an XML element, gathered per run.

Every line becomes one empty `CurrentLineItem` element whose attributes are
the published columns (`to_xml` on a struct of `_`-prefixed strings: NULL
values omit the attribute, empty strings stay, values are escaped). Amounts
print with four decimals, times as ISO 8601 with `T` and fractional seconds
only when not zero. The service-charge element has its own attribute set:
an empty term id, whole-number amounts and a transaction type instead of a
description.

Elements are gathered in two stages. First, per (run, bucket), where the
bucket is a hash of the element, so a run with very many lines is
concatenated by many tasks in parallel; then the few chunks of a run are
joined in bucket order. The fee element sits in its own bucket ahead of all
others, so it always comes first. A known account without lines gets an
empty `CurrentLineItems` element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.times import iso_text
from billcycle.operators.runs import RUN_KEY, known_runs
from billcycle.plans.invoice import invoice_lines
from billcycle.plans.service_charge import service_charge_rows
from billcycle.sources.tables import BillingTables

ELEMENT = "CurrentLineItem"
CONTAINER = "CurrentLineItems"
XSI = "http://www.w3.org/2001/XMLSchema-instance"
DOCUMENT_OPEN = f'<InvoiceCurrentLineItemss xmlns:xsi="{XSI}"><InvoiceCurrentLineItems>'
DOCUMENT_CLOSE = "</InvoiceCurrentLineItems></InvoiceCurrentLineItemss>"

# Hash buckets per run in the first gathering stage. A run gathers at most
# this many chunks in the second stage, and a run with very many lines (one
# hot account can own a tenth of all rows) is cut into this many parts.
DEFAULT_FANOUT = 1024


def _element(*attrs: Column) -> Column:
    return F.to_xml(F.struct(*attrs), {"rowTag": ELEMENT})


def _text(c: str) -> Column:
    return F.col(c).cast("string")


def line_element() -> Column:
    """The element of one non-fee invoice line."""
    return _element(
        F.col("line_type").alias("_Type"),
        _text("account_id").alias("_AccountId"),
        _text("policy_term_id").alias("_PolicyTermId"),
        F.col("policy_reference").alias("_PolicyReference"),
        F.col("transaction_reference").alias("_TransactionReference"),
        _text("transaction_amount").alias("_TransactionAmount"),
        iso_text(F.col("effective_date")).alias("_TransactionEffectiveDate"),
        F.col("receivable_type").alias("_ReceivableTypeCode"),
        _text("invoice_amount").alias("_InvoiceAmount"),
        F.col("description").alias("_Description"),
    )


def fee_element() -> Column:
    """The service-charge element, from a fee row."""
    whole = F.col("service_charge").cast("string")
    return _element(
        F.lit("Z").alias("_Type"),
        _text("account_id").alias("_AccountId"),
        F.lit("").alias("_PolicyTermId"),
        F.col("policy_reference").alias("_PolicyReference"),
        F.col("transaction_reference").alias("_TransactionReference"),
        whole.alias("_TransactionAmount"),
        iso_text(F.col("effective_date")).alias("_TransactionEffectiveDate"),
        F.col("receivable_type").alias("_ReceivableTypeCode"),
        whole.alias("_InvoiceAmount"),
        F.col("transaction_type").alias("_TransactionTypeCode"),
    )


def line_item_xml(t: BillingTables, runs: DataFrame) -> DataFrame:
    """One element per guarded non-fee line: run key, rule_id, element."""
    lines = invoice_lines(t, runs).where(F.col("rule_id") != "R00")
    return lines.select(*RUN_KEY, "rule_id", line_element().alias("element"))


def service_charge_xml(t: BillingTables, runs: DataFrame) -> DataFrame:
    """One fee element per run with a fee line."""
    return service_charge_rows(t, runs).select(*RUN_KEY, "account_id", fee_element().alias("element"))


def _gather(elements: DataFrame) -> DataFrame:
    """Concatenate elements per run: `bucket` -1 holds the fee; the rest
    are spread over hash buckets and sorted inside each."""
    chunks = elements.groupBy(*RUN_KEY, "bucket").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("rule_id", "element"))),
                lambda x: x["element"],
            ),
            "",
        ).alias("chunk"),
        F.count(F.lit(1)).alias("n"),
    )
    return chunks.groupBy(*RUN_KEY).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("bucket", "chunk"))),
                lambda x: x["chunk"],
            ),
            "",
        ).alias("body"),
        F.sum("n").alias("line_count"),
    )


def line_items_container_xml(t: BillingTables, runs: DataFrame, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """One `CurrentLineItems` element per known run: run key, account_id,
    line_count and container."""
    fee = service_charge_xml(t, runs).select(
        *RUN_KEY, F.lit(-1).alias("bucket"), F.lit("R00").alias("rule_id"), "element"
    )
    lines = line_item_xml(t, runs).select(
        *RUN_KEY,
        F.pmod(F.xxhash64("element"), F.lit(fanout)).cast("int").alias("bucket"),
        "rule_id",
        "element",
    )
    gathered = _gather(fee.unionByName(lines))
    scope = known_runs(runs, t.billing_accounts).select(*RUN_KEY)
    joined = scope.join(gathered, list(RUN_KEY), "left")
    count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    container = F.when(
        count > 0, F.concat(F.lit(f"<{CONTAINER}>"), F.col("body"), F.lit(f"</{CONTAINER}>"))
    ).otherwise(F.lit(f"<{CONTAINER}/>"))
    return joined.select(
        *RUN_KEY,
        F.col("run_account_id").alias("account_id"),
        count.alias("line_count"),
        container.alias("container"),
    )


def invoice_documents(t: BillingTables, runs: DataFrame, fanout: int = DEFAULT_FANOUT) -> DataFrame:
    """One XML invoice document per known run: run key, account_id, document."""
    containers = line_items_container_xml(t, runs, fanout)
    return containers.select(
        *RUN_KEY,
        "account_id",
        F.concat(F.lit(DOCUMENT_OPEN), F.col("container"), F.lit(DOCUMENT_CLOSE)).alias("document"),
    )
