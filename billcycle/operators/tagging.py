"""Evaluating several billing rules over one join.

Rules of one family read the same joined rows and differ only in their
filters. Instead of joining once per rule, the family joins once, keeps the
rows that pass at least one rule, and tags each row with the id of every
rule it passes (`explode` of the matching ids). A row that passes two rules
is billed twice, once per rule, exactly as two separate rule queries would
bill it. A test that evaluates to NULL fails, as NULL does in any filter; the
tests are left as they are, so that Spark can push their parts to the scans.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tag_rules(df: DataFrame, tests: dict[str, Column]) -> DataFrame:
    """Rows of `df` passing any of `tests`, one copy per passing rule, with
    the rule's id in `rule_id`."""
    if not tests:
        raise ValueError("no rule selected")
    passes = reduce(lambda a, b: a | b, list(tests.values()))
    ids = F.array(*[F.when(c, F.lit(rule)) for rule, c in tests.items()])
    return df.where(passes).withColumn("rule_id", F.explode(F.filter(ids, lambda x: x.isNotNull())))


def select_tests(tests: dict[str, Column], rules: tuple[str, ...] | None) -> dict[str, Column]:
    if rules is None:
        return tests
    unknown = set(rules) - set(tests)
    if unknown:
        raise ValueError(f"unknown rules for this family: {sorted(unknown)}")
    return {r: c for r, c in tests.items() if r in rules}
