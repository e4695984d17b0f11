"""Exact money arithmetic.

Amounts are decimal(19,4) throughout and never pass through floating point.
Spark widens `a - b` to decimal(20,4) and `sum` to decimal(30,4); results are
cast back to the ledger's decimal(19,4). Any NULL operand makes a row's net
amount NULL, and `sum` skips such rows; a sum over no non-NULL rows is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY_TYPE = DecimalType(19, 4)


def money(c: Column) -> Column:
    return c.cast(MONEY_TYPE)


def billable_amount(prefix: str = "") -> Column:
    """Scheduled amount less redistributed amount of one installment row."""
    return F.col(f"{prefix}schedule_amount") - F.col(f"{prefix}redistributed_amount")


def open_amount(prefix: str = "") -> Column:
    """Amount of one installment row still owed: scheduled less cash, write-offs,
    credits and redistribution."""
    return (
        F.col(f"{prefix}schedule_amount")
        - F.col(f"{prefix}closed_to_cash_amount")
        - F.col(f"{prefix}written_off_amount")
        - F.col(f"{prefix}closed_to_credit_amount")
        - F.col(f"{prefix}redistributed_amount")
    )


def sum_money(c: Column) -> Column:
    return money(F.sum(c))


def neg_sum_money(c: Column) -> Column:
    return money(-F.sum(c))
