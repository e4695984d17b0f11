"""Archives by a round trip, packing against the best packing and the tokenizer."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from billcycle.llm.packing import _reduced, pack_lengths, packed, token_pieces
from billcycle.llm.web_archive import read_archives, write_archives
from tests.llm.conftest import ODD_TEXTS


@pytest.mark.parametrize("range_bytes", [301, 1 << 20])
def test_pages_survive_the_archives(spark, prose, range_bytes):
    long = prose(1, 400)
    htmls = [long, prose(2), long, None, "", "WARC/1.1\r\n\r\n", long, *ODD_TEXTS[4:], "short", "short"]
    urls = [None, "http://a.example/x\r\ny", "", *[f"https://b.example/{i}" for i in range(len(htmls) - 3)]]
    rows = [(i, u, h, "extra") for i, (u, h) in enumerate(zip(urls, htmls, strict=True))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, refers_to string")
    got = {r.record_id: r for r in read_archives(write_archives(pages), range_bytes).collect()}
    assert sorted(got) == list(range(len(htmls)))
    for i, html in enumerate(htmls):
        data = (html or "").encode()
        assert got[i].payload_bytes == len(data)
        if html == long and i != 6:
            assert (got[i].record_type, got[i].refers_to, got[i].payload) == ("revisit", 6, None)
            assert got[i].payload_digest == got[6].payload_digest
        else:
            assert (got[i].record_type, got[i].refers_to, bytes(got[i].payload)) == ("response", None, data)
    assert got[0].url is None and got[1].url == "http://a.example/x%0D%0Ay"
    assert read_archives(write_archives(pages.where("false"))).count() == 0


def fewest(items: list[int], room: int) -> int:
    """The number of bins in the best packing, by trying all."""
    best, items = len(items), sorted(items, reverse=True)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in {b: k for k, b in enumerate(bins) if b >= items[i]}.values():
            place(i + 1, [*bins[:k], bins[k] - items[i], *bins[k + 1 :]])
        place(i + 1, [*bins, room - items[i]])

    place(0, [])
    return best


def test_reduction_keeps_a_best_packing():
    rng = random.Random(1)
    for turn in range(150):
        room = rng.choice([10, 20, 30])
        items = [rng.randint(room // 4 if turn % 3 else 1, room) for _ in range(rng.randint(0, 9))]
        counts = np.bincount(items, minlength=room + 1)
        left = counts.copy()
        fixed = sum(p.times for p in _reduced(left))
        assert fixed + fewest(np.repeat(np.arange(room + 1), left).tolist(), room) == fewest(items, room)
        used = np.zeros(room + 1, int)
        for p in pack_lengths(counts.copy()):
            assert sum(n * k for n, k in p.lengths) <= room
            for n, k in p.lengths:
                used[n] += p.times * k
        assert (used == counts).all()


def test_pieces_are_the_documents_tokens(documents, prose):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [prose(i, 5 * i) for i in range(12)] + ["a  b", " <|endoftext|> x", "don't\n\n stop  ", *ODD_TEXTS]
    rows = packed(token_pieces(documents(texts), path, 64), 64).collect()
    found, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        found.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
        assert r.start == sum(map(len, found[r.doc_id][:-1])) and r.length == len(found[r.doc_id][-1])
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert np.concatenate(found[i]).tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(p) == 64 for p in found[i][1:])
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 64
    assert packed(token_pieces(documents(texts).where("false"), path)).count() == 0
