"""Token ids against another library, spelling variants and conversation trees against trying all."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pytest
import tiktoken

from billcycle.llm import byte_pairs
from billcycle.llm.conversation_tree import prefix_tree
from billcycle.llm.spelling_variants import spelling_variants, word_counts
from tests.llm.conftest import ODD_TEXTS


def test_ids_are_those_of_the_tokenizer(documents, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=byte_pairs.PATTERN, mergeable_ranks=byte_pairs._ranks(path), special_tokens={})
    rng = random.Random(3)
    spans = [(32, 127), (0, 0x3000), (0xE000, 0x20000)]
    noise = ["".join(chr(rng.randrange(*rng.choice(spans))) for _ in range(300)) for _ in range(20)]
    long = ["a" * 30_001, "abcab" * 2000, " " * 5000 + "x", "".join(rng.choices("etaoinshr", k=3000)), prose(5, 60_000)]
    texts = [*ODD_TEXTS, *noise, *long, "a՘b ࢏!", "don't  stop\n\n ", "<|endoftext|>", "same", "same"]
    rows = byte_pairs.decoded(byte_pairs.encoded(documents(texts), path), path).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == plain.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()
    assert byte_pairs.encoded(documents(texts).where("false"), path).count() == 0


def test_new_words_take_microseconds(documents):
    """Hardly any word comes twice here, so nearly all must be put together from their bytes."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=9)) for _ in range(50_000)) for _ in range(16)]
    docs = documents(texts).coalesce(1)
    byte_pairs.encoded(docs.limit(1), path).count()
    begin = time.perf_counter()
    assert byte_pairs.encoded(docs, path).selectExpr("sum(size(ids))").first()[0] > 800_000
    assert time.perf_counter() - begin < 60


def are_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("letters", ["ab", "abcdé", "aàÀ÷z"])
def test_variants_are_those_of_all_pairs(spark, letters):
    rng = random.Random(letters)
    counts = {"".join(rng.choices(letters, k=rng.randint(3, 7))): rng.choice([1, 2, 3, 5, 9, 20, 50]) for _ in range(250)}
    counts |= {"lonely": 4, "x" * 300: 2, "x" * 301: 4, "x" * 302: 8}
    words = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()], "word string, n bigint, form string")
    found = {r.word: r for r in spelling_variants(words).collect()}
    assert found.keys() == counts.keys()
    form = {}
    for word, n in counts.items():
        near = [w for w in counts if are_near(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = best if near and counts[best] >= 2 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), form[word])
        assert found[word].form_n == counts.get(form[word])
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        assert found[word].root == root
    assert spelling_variants(words.where("false")).count() == 0


def test_words_are_runs_of_letters(documents):
    texts = [*ODD_TEXTS, "Étage étage ÉTAGE x1y", "Stage,stage;STAGE日stage", "naïve " * 40_000]
    got = {r.word: r.n for r in word_counts(documents(texts), 5).collect()}
    assert got == {"x" * 5000: 1, "Étage": 2, "étage": 1, "stage": 4, "naïve": 40_000}
    assert word_counts(documents(texts).where("false")).count() == 0


def tree_by_hand(talks: dict[int, list[tuple[str, str]]]) -> dict[tuple, tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    out = {}
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = [m for m in below if not any(len(x) > len(m) and x[: len(m)] == m for x in below)]
        ends = ",".join(map(str, sorted(c for c in own if len(talks[c]) == len(node))))
        out[min(own), len(node)] = (
            min(members[node[:-1]]) if node else None,
            len(own),
            sum(len(m) == len(node) + 1 for m in below),
            len(leaves),
            sum((len(members[m]) - 1) * len(m[-1][1]) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return out


@pytest.mark.parametrize("block_turns", [1, 7, 40, 10_000])
def test_tree_has_every_beginning(spark, block_turns):
    """Conversations made up of few different turns, so that many begin alike."""
    rng = random.Random(block_turns)
    said = [("user", "hi"), ("user", "hello you"), ("assistant", ""), ("", "é日"), ("assistant", "hi")]
    talks = {c * 3: rng.choices(said, k=rng.choice([0, 1, 2, 3, 4, 6])) for c in range(120)}
    talks |= {1000 + c: [said[0]] * 5 for c in range(60)} | {5: said * 80, 7: [*said * 79, said[0]], -2: []}
    rows = [(c, t if t else None, r or None, x or None, 1) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody's", 1)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = prefix_tree(turns, ids, block_turns).collect()
    want = tree_by_hand(talks)
    assert len(got) == len(want)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want
    assert prefix_tree(turns.where("false")).count() == 0
