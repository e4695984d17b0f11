"""Near duplicates, shared lines and benchmark passages against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from billcycle.llm import decontamination
from billcycle.llm import near_duplicates as near_duplicates_module
from billcycle.llm.components import connected_components
from billcycle.llm.cuckoo import CuckooFilter
from billcycle.llm.line_dedup import LineIndex, without_shared_lines
from billcycle.llm.near_duplicates import near_duplicates, without_near_duplicates
from corpus_pipeline import drop_shared_lines
from tests.llm.conftest import ODD_TEXTS

SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def small(text):
    return (text or "").translate(SMALL)


def test_near_duplicates_match_all_pairs(documents, prose):
    base = prose(1).split()
    texts = [prose(i) for i in range(8)] + [prose(1), prose(1).upper()]
    texts += [" ".join([*base[:k], f"edit{k}", *base[k + 1 :]]) for k in range(10, 40, 3)] + ODD_TEXTS + ["one", "two one"]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", small(t))
        sets.append({tuple(w[i : i + 3]) for i in range(max(len(w) - 2, 1))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(texts), 3, 0.85).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_near_duplicates_within_a_template_match_all_pairs(documents, prose, monkeypatch):
    monkeypatch.setattr(near_duplicates_module, "BLOCK", 50)
    page, texts = prose(0, 100).split(), []
    for i in range(200):  # pages are 0.80 alike, and each of the first 100 has one that is 0.88 like it
        own = prose(i + 1, 10).split()
        texts += [" ".join([*page[:60], *fill, *page[60:]]) for fill in ([own, own[:5] + prose(i + 1000, 5).split()] if i < 100 else [own])]
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in (small(t).split() for t in texts)]
    links = [(i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j]) if 100 * len(a & b) >= 85 * len(a | b)]
    root = list(range(len(texts)))
    for _ in range(3):
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    assert 150 < len(set(root)) < 250
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(texts), 3, 0.85).collect()}
    assert got == dict(enumerate(root))


def test_no_documents(documents):
    empty = documents(["x"]).where("false")
    assert near_duplicates(empty).count() == 0
    assert without_near_duplicates(empty).columns == empty.columns


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a bigint, b bigint")
    got = dict(connected_components(links).collect())
    assert got == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def without_lines(texts: dict[int, str | None]) -> dict[int, str]:
    def key(line):
        return small(line.strip(" \t\n\v\f\r"))

    held = {}
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            held.setdefault(key(line), set()).add(i)
    return {
        i: "\n".join(x for x in (t or "").split("\n") if len(key(x)) < 10 or min(held[key(x)]) == i) for i, t in texts.items()
    }


def test_copies_with_blank_lines_leave_nothing(spark, documents, prose):
    text = f"{prose(1)}\n\n \t\n{prose(2)}\n"
    left = drop_shared_lines(spark, documents([text, text, prose(3)]).withColumn("n_chars", F.lit(0).cast("bigint")), "")
    assert {r.doc_id for r in left.collect()} == {0, 2}


def test_documents_come_and_go(spark, documents):
    shared = "this line is shared"
    texts = [f"{shared}\nfirst of its own", f" {shared.upper()}\nsecond line of two\n{shared}", "short\nshort", f"tail\n{shared}\t", *ODD_TEXTS]
    docs = documents([*texts, "short\nsecond line of two"])
    texts = dict(enumerate([*texts, "short\nsecond line of two"]))
    index = LineIndex(spark)

    def check(held):
        table = docs.where(docs.doc_id.isin(held))
        got = without_shared_lines(table, index)
        assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
        assert {r.doc_id: r.text for r in got.collect()} == without_lines({i: texts[i] for i in held})

    index.insert(docs.where("doc_id >= 2"))
    check([i for i in texts if i >= 2])
    index.insert(docs.where("doc_id < 2"))
    check(list(texts))
    index.delete(docs.where("doc_id in (0, 3)"))
    check([i for i in texts if i not in (0, 3)])
    in_parts = LineIndex(spark)
    in_parts.insert(docs, parts=3)
    in_parts.delete(docs.where("doc_id in (0, 3)"))
    assert in_parts.version == 4
    assert sorted(in_parts.shared_lines().collect()) == sorted(index.shared_lines().collect()) != []
    again = LineIndex(spark, index.path, index.version)
    again.insert(docs.where("doc_id = 0"))
    index = again
    check([i for i in texts if i != 3])


@pytest.mark.parametrize("count", [0, 1, 200, 20_000])
def test_cuckoo_filter_forgets_only_what_is_removed(count):
    keys = np.unique(np.random.default_rng(count).integers(0, 2**63, count).astype(np.uint64))
    held = CuckooFilter.of(keys)
    gone, left = keys[::2], keys[1::2]
    held.remove(gone)
    assert held.contains(left).all()
    assert held.contains(gone).mean() < 0.01 if len(gone) else True


@pytest.mark.parametrize("block_words", [2_000_000, 60])
def test_benchmark_matches_equal_a_plain_search(spark, documents, prose, monkeypatch, block_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    items = [("a", prose(50, 40)), ("b", prose(51, 13)), ("c", "Tiny item, three"), ("a", prose(52, 20)), ("d", None), ("e", " . "), (None, prose(3))]
    quote = items[0][1].split()
    texts = [prose(i, 60) for i in range(3)] + [
        f"{prose(5, 30)} {' '.join(quote[4:30])}", " ".join(quote[:12]), items[1][1].upper(), "so, TINY -item three! tiny item", items[3][1] * 2, *ODD_TEXTS
    ]
    windows = {}
    for item, text in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))
        for i in range(max(len(w) - 13, 0) + 1 if w and item else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    want = {}
    for doc_id, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", small(text))
        hit, found = set(), set()
        for k, ids in windows.items():
            for i in range(len(w) - len(k) + 1):
                if tuple(w[i : i + len(k)]) == k:
                    hit |= set(range(i, i + len(k)))
                    found |= ids
        want[doc_id] = (len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = decontamination.contamination(documents(texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, list(r["items"]), r.contaminated) for r in got} == want


def test_columns_named_like_the_counts_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a line that is shared", "x", 7), (2, "a line that is shared\nb", "y", 8)], "doc_id long, text string, n_dropped string, n_lines int")
    index = LineIndex(spark)
    index.insert(docs)
    rows = {tuple(r) for r in without_shared_lines(docs, index).where("n_dropped >= 0").collect()}
    assert rows == {(1, "a line that is shared", 1, 0), (2, "b", 2, 1)}
    nothing = docs.where("false")
    index = LineIndex(spark)
    index.insert(nothing)
    assert without_shared_lines(nothing, index).count() == 0
