"""Quality rules for documents, tried in the order that rejects most for least work.

Everything here is built from Spark's own functions and runs in the JVM,
without a shuffle. Each rule's cost and the share of documents that it
rejects are measured on a sample. The rules then form one expression that
stops at the first rule a document fails, so the order changes the time
taken, never the result.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.llm.storage import saved

SAMPLE_ROWS = 2000
MOST_REPEATS = 512
_GAP = r"[\x20\x09-\x0D]+"
_GAPS = " \t\n\x0b\x0c\r"

#: Each rule tells which documents fail, from `text` and the columns of `measured`.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_phrases": lambda: 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
    "many_symbols": lambda: 10 * F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 10 * F.col("n_dup_lines") > 3 * F.size(F.split("text", "\n")),
    "odd_word_length": lambda: ~F.col("word_chars").between(2 * F.col("n_words"), 15 * F.col("n_words")),
    "few_letters": lambda: 10 * F.length(F.regexp_replace("text", r"[^\p{L}]+", "")) < 7 * F.col("word_chars"),
    "capitals": lambda: 10 * F.length(F.regexp_replace("text", r"[^\p{Lu}]+", "")) > 3 * F.col("word_chars"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often `body` names it."""
    return F.transform(F.array(value), body)[0]


def measured(docs: DataFrame) -> DataFrame:
    """`doc_id` and `text` of `docs` (more columns are ignored) with, all long:
    `n_words`, runs of characters between ASCII white space; `word_chars`, the characters in
    them; `n_symbols`, characters of #*$%&|<>; `n_dup_lines`, lines with a word
    that equal an earlier line; `n_repeat_words`, words in 3-word phrases that
    the document has twice or more. All are 0 for null and empty texts."""
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(_GAPS))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _GAP))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_GAPS)) != "")
    both = let(words, lambda w: F.struct(F.size(w).cast("bigint").alias("n"), _repeated_words(w).alias("repeated")))
    out = docs.select(
        "doc_id",
        text.alias("text"),
        both.alias("words"),
        F.length(F.regexp_replace(text, _GAP, "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
    )
    return out.select(
        "doc_id", "text", F.col("words.n").alias("n_words"), "word_chars", "n_symbols", "n_dup_lines", F.col("words.repeated").alias("n_repeat_words")
    )


def _repeated_words(words: Column) -> Column:
    phrases = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(p: Column) -> Column:
        """Words under the phrases that occur again, which sorting brings side by side."""
        placed = F.array_sort(F.transform(p, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        again = let(
            placed,
            lambda s: F.filter(s, lambda e, i: (F.get(s, i - 1).x == e.x) | F.coalesce(F.get(s, i + 1).x == e.x, F.lit(False))),
        )
        return let(
            F.array_sort(F.transform(again, lambda e: e.i)),
            lambda at: F.aggregate(
                F.transform(at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3)))),
                F.lit(0).cast("bigint"),
                lambda n, x: n + x,
            ),
        )

    return let(
        phrases, lambda p: F.when(F.size(F.array_distinct(p)) == F.size(p), F.lit(0).cast("bigint")).otherwise(covered(p))
    )


def sampled(docs: DataFrame) -> DataFrame:
    """About `SAMPLE_ROWS` rows of `docs`, the same ones each time, from all over the table: a hash of `doc_id` picks them."""
    parts = 1 << 40
    share = min(1.0, SAMPLE_ROWS / max(docs.select("doc_id").count(), 1))
    return docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) < int(share * parts))


def cascade_order(docs: DataFrame, rules: dict[str, Callable[[], Column]] = RULES) -> list[str]:
    """The rules' names, the one that rejects most per second first, as measured
    on a sample of `docs` (`doc_id`, `text`). A rule is repeated until it takes
    several times as long as a job that does nothing."""
    sample = saved(measured(sampled(docs)), "rules-sample")

    def timed(fails: Column, times: int) -> tuple[float, int]:
        rows = sample.withColumn("_time", F.explode(F.sequence(F.lit(1), F.lit(times))))
        began = time.perf_counter()
        rejected = rows.agg(F.count_if(fails & (F.col("_time") > 0))).first()[0]
        return time.perf_counter() - began, rejected // times

    timed(F.lit(False), 1)
    idle = min(timed(F.lit(False), 1)[0] for _ in range(3))
    worth = {}
    for name, fails in rules.items():
        times, (seconds, rejected) = 1, timed(fails(), 1)
        while seconds < 3 * idle and times < MOST_REPEATS:
            times *= 8
            seconds, rejected = timed(fails(), times)
        worth[name] = rejected * times / max(seconds - idle, 1e-6)
    return sorted(rules, key=lambda name: -worth[name])


def judged(docs: DataFrame, rules: dict[str, Callable[[], Column]] = RULES) -> DataFrame:
    """`docs`, `measured`, with `failed_rule`: null if the document passes all
    rules. A document is done with at the first rule that it fails, in the order
    of `cascade_order`. Of those it fails, the first in the order of `rules` is
    named, so that repeated runs agree."""
    fails = F.lit(False)
    for name in reversed(cascade_order(docs, rules)):
        fails = F.when(rules[name](), True).otherwise(fails)
    named = F.lit(None).cast("string")
    for name in reversed(rules):
        named = F.when(rules[name](), F.lit(name)).otherwise(named)
    return measured(docs).withColumn("failed_rule", F.when(fails, named))
