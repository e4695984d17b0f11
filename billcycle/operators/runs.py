"""Invoice runs: which accounts are invoiced, and with which parameters.

A run is one account invoiced for one billing period. Its parameters travel as
columns of a `runs` DataFrame, so one Spark job can invoice every account at
once, accounts can have different billing periods, and several periods (or
several values of a switch) can be computed side by side. When the
parameters are literals, Catalyst folds them through the join with `runs`
and pushes the period bounds down to the Parquet scans.

Run columns:

- `run_account_id`: the invoiced account.
- `run_period`: index of the parameter set (0 for a single period); together
  with `run_account_id` it identifies the run.
- `last_invoice_date` (L), `invoice_date` (I), `last_produced_at` (P): the
  period bounds, held at minute precision.
- `include_pending_cancel`: 1 bills terms pending cancellation, 0 does not;
  any other value empties the rules that test it.
- `service_charge`: flat fee in whole currency units; no fee line when <= 0.
- `run_ts`: the time the run is made, used as the fee's effective date.

Runs for the same periods on every account can also be held packed: one row per
account with its parameter sets in the array `run_periods`. `join_runs` and
`each_period` give their rows; so several periods multiply neither the accounts
nor the ledger on the way into a join.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.functions.times import ntz_literal, round_to_minute, round_to_minute_col

RUN_KEY: tuple[str, ...] = ("run_account_id", "run_period")

RUN_COLS: tuple[str, ...] = (
    "run_account_id",
    "run_period",
    "last_invoice_date",
    "invoice_date",
    "last_produced_at",
    "include_pending_cancel",
    "service_charge",
    "run_ts",
)


#: Holds the parameter sets of packed runs.
PERIODS = "run_periods"


@dataclass(frozen=True)
class InvoiceParams:
    """Parameters of one billing period. Times are rounded to the minute."""

    invoice_date: datetime
    last_produced_at: datetime
    last_invoice_date: datetime
    include_pending_cancel: int = 0
    service_charge: int = 10
    run_ts: datetime | None = None

    def rounded(self) -> "InvoiceParams":
        return replace(
            self,
            invoice_date=round_to_minute(self.invoice_date),
            last_produced_at=round_to_minute(self.last_produced_at),
            last_invoice_date=round_to_minute(self.last_invoice_date),
        )

    def with_switch(self, include_pending_cancel: int) -> "InvoiceParams":
        return replace(self, include_pending_cancel=include_pending_cancel)


def _ts(value: datetime) -> Column:
    return ntz_literal(value)


def _param_columns(params: InvoiceParams, period: int) -> list[Column]:
    p = params.rounded()
    run_ts = _ts(p.run_ts) if p.run_ts is not None else F.localtimestamp()
    return [
        F.lit(period).cast("bigint").alias("run_period"),
        _ts(p.last_invoice_date).alias("last_invoice_date"),
        _ts(p.invoice_date).alias("invoice_date"),
        _ts(p.last_produced_at).alias("last_produced_at"),
        F.lit(int(p.include_pending_cancel)).cast("bigint").alias("include_pending_cancel"),
        F.lit(int(p.service_charge)).cast("bigint").alias("service_charge"),
        run_ts.alias("run_ts"),
    ]


def invoice_runs(accounts: DataFrame, params: InvoiceParams | Iterable[InvoiceParams]) -> DataFrame:
    """One run per distinct account of `accounts` and per parameter set.

    The k-th parameter set gets `run_period` k. The parameters are literals, so
    for a single set Catalyst folds them into the rule filters.
    """
    sets = [params] if isinstance(params, InvoiceParams) else list(params)
    ids = accounts.select(F.col("account_id").alias("run_account_id")).where(
        F.col("run_account_id").isNotNull()
    ).distinct()
    out = None
    for k, p in enumerate(sets):
        part = ids.select("run_account_id", *_param_columns(p, k))
        out = part if out is None else out.unionByName(part)
    return out


def packed_runs(accounts: DataFrame, sets: Iterable[InvoiceParams]) -> DataFrame:
    """The runs of `invoice_runs`, packed: one row per distinct account."""
    periods = F.array(*[F.struct(*_param_columns(p, k)) for k, p in enumerate(sets)])
    ids = accounts.select(F.col("account_id").alias("run_account_id")).where("run_account_id is not null").distinct()
    return ids.select("run_account_id", periods.alias(PERIODS))


def each_period(df: DataFrame) -> DataFrame:
    """`df` with a row for each of its runs' periods, if these are packed."""
    if PERIODS not in df.columns:
        return df
    return df.select(*[c for c in df.columns if c != PERIODS], F.inline(PERIODS))


def join_runs(df: DataFrame, runs: DataFrame, account: str) -> DataFrame:
    """Rows of `df` with every run of the account in the column `account`."""
    return each_period(df.join(runs, df[account] == runs["run_account_id"]))


def runs_from_frame(df: DataFrame) -> DataFrame:
    """Runs given as a table with per-account parameters (`account_id` and the
    other run columns); period times are rounded to the minute."""
    return df.select(
        F.col("account_id").cast("bigint").alias("run_account_id"),
        (F.col("run_period") if "run_period" in df.columns else F.lit(0))
        .cast("bigint")
        .alias("run_period"),
        round_to_minute_col(F.col("last_invoice_date")).alias("last_invoice_date"),
        round_to_minute_col(F.col("invoice_date")).alias("invoice_date"),
        round_to_minute_col(F.col("last_produced_at")).alias("last_produced_at"),
        F.col("include_pending_cancel").cast("bigint").alias("include_pending_cancel"),
        F.col("service_charge").cast("bigint").alias("service_charge"),
        F.col("run_ts").cast("timestamp_ntz").alias("run_ts"),
    )


def known_runs(runs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Runs whose account exists in `accounts`; others produce no invoice."""
    return runs.join(
        accounts.select(F.col("account_id").alias("run_account_id")), "run_account_id", "left_semi"
    )


def _period_span(runs: DataFrame) -> tuple[Column, Column]:
    """The earliest L and the latest I over all runs, as scalar subqueries
    over `runs` that Spark evaluates once per query."""
    if PERIODS in runs.columns:
        runs = runs.select(
            F.array_min(f"{PERIODS}.last_invoice_date").alias("last_invoice_date"),
            F.array_max(f"{PERIODS}.invoice_date").alias("invoice_date"),
        )
    return (
        runs.select(F.min("last_invoice_date")).scalar(),
        runs.select(F.max("invoice_date")).scalar(),
    )


def activity_envelope(runs: DataFrame, c: Column) -> Column:
    """True when `c` lies in [earliest L, latest I): a pre-filter for payment
    events, applied to a table before its join with `runs`, so events outside
    every window are never shuffled; the exact per-run test follows the join."""
    lo, hi = _period_span(runs)
    return (c >= lo) & (c < hi)


def due_envelope(runs: DataFrame, c: Column) -> Column:
    """True when the due time `c` lies in (earliest L, latest I]: the
    pre-filter counterpart of `activity_envelope` for due dates."""
    lo, hi = _period_span(runs)
    return (c > lo) & (c <= hi)


def last_invoice_of_any(df: DataFrame) -> Column:
    """The latest L of the runs on a row of `df`, whose runs may be packed."""
    return F.array_max(f"{PERIODS}.last_invoice_date") if PERIODS in df.columns else F.col("last_invoice_date")


def due_not_before_periods(runs: DataFrame, c: Column) -> Column:
    """True when the due time `c` is not before the earliest L or I of any
    run: a pre-filter for rules that bill only installments due from the
    last invoice date on."""
    if PERIODS in runs.columns:
        earliest = F.least(*[F.array_min(f"{PERIODS}.{bound}") for bound in ("last_invoice_date", "invoice_date")])
    else:
        earliest = F.least("last_invoice_date", "invoice_date")
    lo = runs.select(F.min(earliest)).scalar()
    return c >= lo


def run_table(runs: DataFrame) -> DataFrame:
    """Runs under the published column names (`account_id` for the account)."""
    return runs.select(F.col("run_account_id").alias("account_id"), *RUN_COLS[1:])


# The billing period of the published example invoice: invoiced on
# 2024-05-06, previous invoice dated 2024-02-06 and produced at
# 00:43:59.380 that night (held as 00:44:00), pending-cancellation terms
# excluded, a fee of 10, and the run made at 2024-05-06 01:00:00.
EXAMPLE_PERIOD = InvoiceParams(
    invoice_date=datetime(2024, 5, 6),
    last_produced_at=datetime(2024, 2, 6, 0, 43, 59, 380000),
    last_invoice_date=datetime(2024, 2, 6),
    include_pending_cancel=0,
    service_charge=10,
    run_ts=datetime(2024, 5, 6, 1, 0, 0),
)
