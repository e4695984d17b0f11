"""Code, source-type and date expressions used by the billing rules.

Billing codes are compared the way the ledger's database compares them:
case does not matter and trailing spaces are ignored. Stored values are kept
as they are; only comparisons go through `norm_code`. A comparison with NULL
is never true, so every `!=` test also drops rows whose code is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: ColumnOrName) -> Column:
    """Canonical spelling of a code: upper case, trailing spaces removed."""
    return F.upper(F.rtrim(_col(c)))


def code_is(c: ColumnOrName, *codes: str) -> Column:
    """True when the code equals one of `codes`; NULL for a NULL code."""
    n = norm_code(c)
    if len(codes) == 1:
        return n == F.lit(codes[0])
    return n.isin(*codes)


def code_is_not(c: ColumnOrName, code: str) -> Column:
    """True when the code differs from `code`; NULL (so: fails) for a NULL code."""
    return norm_code(c) != F.lit(code)


def receivable_source_type(policy_term_id: ColumnOrName) -> Column:
    """Write-off source type an installment implies.

    'IS' (installment) when the installment's own policy term id is neither
    NULL nor 0, else 'CH' (charge).
    """
    return F.when(F.coalesce(_col(policy_term_id), F.lit(0)) != 0, F.lit("IS")).otherwise(
        F.lit("CH")
    )


def reversal_type_code(write_off_type: ColumnOrName) -> Column:
    """Transaction type of a write-off reversal: WO -> WOR, WA -> WAR, else NULL."""
    n = norm_code(write_off_type)
    return F.when(n == "WO", F.lit("WOR")).when(n == "WA", F.lit("WAR"))


def reversal_date(reversed_at: ColumnOrName) -> Column:
    """Calendar day of a reversal time; no time zone shift for timestamp_ntz."""
    return F.to_date(_col(reversed_at))
