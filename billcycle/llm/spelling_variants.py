"""Words and the more frequent words that they may be misspellings of.

Two words are near if one inserted, deleted or replaced character makes them
equal. They are found in an index of rotations: a word with an end mark is
turned until the character in question comes last, so that words near each
other by that place agree in all that stands before it and lie side by side
in the sorted rotations. Such a group has at most one word for each character
of the alphabet and one without any, however many words there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billcycle.llm.storage import saved
from billcycle.llm.words import in_slices

_END = "$"  # in no word
#: Lower-cases A-Z and blanks all but letters, in Latin-1, where a character is a byte.
_LETTERS = bytes(b + 32 * (65 <= b <= 90) if 65 <= b <= 90 or 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_HELD = 300_000


def word_counts(docs: DataFrame, shortest: int = 5) -> DataFrame:
    """`word` and `n`, how often it occurs in the texts of `docs` (`text`; more columns are ignored).

    Words are runs of A-Z, a-z and U+00C0 to U+00FF of at least `shortest`
    characters, lower-cased in A-Z only. Null texts have no words.
    """
    rows = docs.select("text").mapInArrow(partial(_counted, shortest=shortest), "word string, n bigint")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """`words` (`word`, distinct and without null, and its count `n`; more columns are ignored) with

    - `n_near`: how many of the words are near it,
    - `form`, `form_n`: the most frequent near word and its count, if that is
      at least twice `n`; of several the first in code-point order; else null,
    - `root`: where following forms from word to word ends; the word itself if it has none.

    Words may hold any character but `$`; the empty word counts as a word. No words, no rows.
    """
    words = saved(words.select("word", F.col("n").cast("bigint")), "words")
    best = _nearest(words)
    has_form = F.col("best.n") >= 2 * F.col("n")
    found = saved(
        words.join(best, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
            F.when(has_form, F.col("best.word")).alias("form"),
            F.when(has_form, F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))


def _nearest(words: DataFrame) -> DataFrame:
    """`word`, `n_near` and `best` (`n`, `word`) for words with a near one."""
    w, i = F.col("word"), F.col("i")
    places = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length(w))).alias("i"))
    rest, before = F.substring(w, i + 2, F.length(w)), F.substring(w, F.lit(1), i)
    # the rotation that ends with the character at place i, and the whole word's that ends before it
    skipped = F.struct(F.concat(rest, F.lit(_END), before).alias("rotation"), F.substring(w, i + 1, F.lit(1)).alias("last"))
    whole = F.struct(F.concat(F.substring(w, i + 1, F.length(w)), F.lit(_END), before).alias("rotation"), F.lit("").alias("last"))
    both = F.when(i < F.length(w), F.array(skipped, whole)).otherwise(F.array(whole))
    rotations = places.select("n", F.explode(both).alias("r")).select("r.rotation", "r.last", "n")
    group = Window.partitionBy("rotation").orderBy("last")
    neighbour = F.lag("last").over(group).isNotNull() | F.lead("last").over(group).isNotNull()
    groups = rotations.withColumn("shared", neighbour).where("shared").groupBy("rotation").agg(
        F.collect_list(F.struct("last", "n")).alias("members")
    )
    parts = F.split("rotation", r"\$")
    member = groups.select(parts[0].alias("after"), parts[1].alias("before"), "members", F.explode("members").alias("own"))

    def spelled(m: Column) -> Column:
        return F.concat("before", m["last"], "after")

    def is_near(m: Column) -> Column:
        # in a run of equal characters, dropping any gives the same word: the last one counts
        longer = F.concat(m["last"], F.col("own.last"))
        indel = (m["last"] == "") | (F.col("own.last") == "")
        return (m["last"] != F.col("own.last")) & ~(indel & F.startswith("after", longer))

    near = F.transform(F.filter("members", is_near), lambda m: F.struct((-m.n).alias("n"), spelled(m).alias("word")))
    found = member.select(spelled(F.col("own")).alias("word"), F.size(near).alias("n_near"), F.array_min(near).alias("best"))
    found = found.where("n_near > 0").groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n_near", F.struct((-F.col("best.n")).alias("n"), "best.word").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """Each word with the end of its chain. Every round doubles the steps taken;
    counts double at each step, so a chain is short."""
    while True:
        forms = saved(forms, "roots")
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = forms.join(onward, "root", "left")
        if step.where("next is not null").isEmpty():
            return forms
        forms = step.select("word", F.coalesce("next", "root").alias("root"))


def _counted(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in in_slices(batches):
        for text in batch.column("text").to_pylist():
            words = (text or "").encode("latin-1", "replace").translate(_LETTERS).split()
            counts.update(w for w in words if len(w) >= shortest)
        if len(counts) >= _HELD:
            yield _count_rows(counts)
            counts.clear()
    yield _count_rows(counts)


def _count_rows(counts: Counter[bytes]) -> pa.RecordBatch:
    words = pa.array([w.decode("latin-1") for w in counts], pa.string())
    return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])
