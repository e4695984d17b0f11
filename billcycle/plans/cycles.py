"""Backfilling consecutive monthly billing cycles in one job.

Each cycle is one parameter set; all cycles' runs are bound together
(`run_period` k for cycle k) and billed by a single plan, so each table is
scanned once for all cycles instead of once per cycle. Nothing billed in
one cycle is marked invoiced for the next, so a line may recur.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.functions.times import ntz_literal
from billcycle.operators.runs import InvoiceParams, packed_runs
from billcycle.plans.invoice import PUBLISHED_COLS, invoice_lines
from billcycle.sources.tables import BillingTables


def _add_months(day: datetime, months: int) -> datetime:
    """The same day `months` later, or the last one of a month that is too short."""
    year, month = day.year + (day.month - 1 + months) // 12, (day.month - 1 + months) % 12 + 1
    return day.replace(year=year, month=month, day=min(day.day, monthrange(year, month)[1]))


def cycle_params(first_cycle: datetime, cycles: int, service_charge: int = 10) -> list[InvoiceParams]:
    """Cycle k runs from L = first_cycle + k months to I = L + 1 month; the
    previous invoice was produced at 00:44 on L and the run is made at 01:00
    on I."""
    out = []
    for k in range(cycles):
        last = _add_months(first_cycle, k)
        inv = _add_months(first_cycle, k + 1)
        out.append(
            InvoiceParams(
                invoice_date=inv,
                last_produced_at=datetime.combine(last.date(), time(0, 44)),
                last_invoice_date=last,
                include_pending_cancel=0,
                service_charge=service_charge,
                run_ts=datetime.combine(inv.date(), time(1, 0)),
            )
        )
    return out


def invoice_cycle_lines(t: BillingTables, sets: Sequence[InvoiceParams]) -> DataFrame:
    """Invoice lines of every cycle, each tagged with its invoice date."""
    runs = packed_runs(t.billing_accounts, sets)
    dates = F.array(*[ntz_literal(p.rounded().invoice_date) for p in sets])
    lines = invoice_lines(t, runs)
    return lines.select(
        F.element_at(dates, (F.col("run_period") + 1).cast("int")).alias("cycle_invoice_date"),
        *PUBLISHED_COLS,
    )



