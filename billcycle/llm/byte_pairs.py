"""Byte-level BPE: texts to token ids and back.

Each task cuts its texts into pieces by the vocabulary's split pattern and
numbers the distinct pieces of about 32 MB of text at a time. Only those
become token ids: starting from the ids of their bytes, each round joins, in
many pieces at once, the neighbours that make a piece's token of lowest rank.
The texts are then put together from their pieces' numbers. Nothing is
shuffled, and no dictionary grows with the corpus.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billcycle.llm.words import in_slices

#: How the texts of a byte-level vocabulary are cut before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLOCK_BYTES = 32 << 20
#: Bytes of pieces that are joined in the same rounds: few enough for a processor's cache.
_ROUND_BYTES = 1 << 17
#: Stands before each piece and joins nothing.
_BEGIN = -1
_NO_RANK = np.iinfo(np.int32).max


def encoded(docs: DataFrame, ranks_file: str) -> DataFrame:
    """`doc_id` and `ids` (array of int), the token ids of each text of `docs`
    (`doc_id` long, `text`; more columns are ignored), in the order of `docs`.

    `ranks_file` lists a token in base64 and its rank on each line; ranks are
    the ids, and every single byte has one. Special tokens are ordinary text.
    Null and empty texts have no ids; repeated rows and ids stay.
    """
    ranks = _ranks(ranks_file)
    byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_ids_of, byte_ids=byte_ids, joins=_sorted_joins(_joins(ranks))), "doc_id bigint, ids array<int>"
    )


def decoded(tokens: DataFrame, ranks_file: str) -> DataFrame:
    """`tokens` (`doc_id`, `ids`) with `bytes`, the tokens' bytes end to end.
    Ids that are null or not in the vocabulary stop the job."""
    return tokens.select("doc_id", "ids").mapInArrow(
        partial(_bytes_of, ranks_file=ranks_file), "doc_id bigint, ids array<int>, bytes binary"
    )


def _ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _joins(ranks: dict[bytes, int]) -> dict[tuple[int, int], int]:
    """The two tokens that each longer token is made of. Tokens of lower rank
    join first, so these two are what is left of its bytes by then."""
    found = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            options = [ranks.get(a + b, rank) for a, b in zip(parts[:-1], parts[1:], strict=True)]
            at = options.index(min(options))
            if options[at] == rank:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            found[ranks[parts[0]], ranks[parts[1]]] = rank
    return found


def _sorted_joins(joins: dict[tuple[int, int], int]) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of tokens as one number, ascending, and what it makes. The last stands for no pair."""
    pairs = sorted((a << 32 | b, made) for (a, b), made in joins.items())
    pairs.append((np.iinfo(np.int64).max, _NO_RANK))
    return np.array([pair for pair, _ in pairs]), np.array([made for _, made in pairs], np.int32)


def _made(joins: tuple[np.ndarray, np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The token that each of `a` makes with its neighbour in `b`, or `_NO_RANK`."""
    known, tokens = joins
    pairs = a.astype(np.int64) << 32 | b
    at = np.searchsorted(known, pairs)
    return np.where(known[at] == pairs, tokens[at], _NO_RANK)


def _merged(ids: np.ndarray, lengths: np.ndarray, joins: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of the pieces after all joins, and for each piece where its own begin and how many they are.

    `ids` has the bytes' tokens of all pieces end to end, `lengths` of them for
    each. A token ranks above those it is made of; so all pairs of a piece's
    lowest rank can be joined at once, from the left.
    """
    parts = np.insert(ids, np.cumsum(lengths) - lengths, _BEGIN)
    made = _made(joins, parts, np.roll(parts, -1))
    piece, sizes = np.arange(len(lengths)), lengths + 1
    tokens, pieces, counts = [], [], []
    while True:
        lowest = np.minimum.reduceat(made, np.cumsum(sizes) - sizes)
        goes_on = lowest != _NO_RANK
        if not goes_on.all():
            stays = np.repeat(goes_on, sizes)
            tokens.append(parts[~stays])
            pieces.append(piece[~goes_on])
            counts.append(sizes[~goes_on])
            if not goes_on.any():
                break
            parts, made, piece, sizes, lowest = parts[stays], made[stays], piece[goes_on], sizes[goes_on], lowest[goes_on]
        own = np.repeat(np.arange(len(piece)), sizes)
        at = np.flatnonzero(made == lowest[own])
        follows = np.diff(at, prepend=-1) == 1
        if follows.any():  # of three or more equal tokens, every second pair
            nth = np.arange(len(at))
            at = at[(nth - np.maximum.accumulate(np.where(follows, 0, nth))) % 2 == 0]
        parts[at] = made[at]
        sizes = sizes - np.bincount(own[at], minlength=len(piece))
        stays = np.ones(len(parts), bool)
        stays[at + 1] = False
        parts, made = parts[stays], made[stays]
        at -= np.arange(len(at))  # each join moves what follows up by one
        made[at - 1] = _made(joins, parts[at - 1], parts[at])
        made[at] = _made(joins, parts[at], parts.take(at + 1, mode="wrap"))
    order, sizes = np.concatenate(pieces), np.concatenate(counts)
    first, count = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    first[order], count[order] = np.cumsum(sizes) - sizes + 1, sizes - 1
    return np.concatenate(tokens), first, count


@cache
def _disputed() -> dict[int, str]:
    """Characters that are letters or numbers in one version of Unicode and not
    in another, with signs of the kind that the tokenizer's own library sees."""
    every = "".join(chr(c) for c in range(0x250, 0x110000) if not 0xD800 <= c < 0xE000)
    single = {bytes([b]): b for b in range(256)}
    here, there = {}, {}
    for kind, sign in [(r"\p{L}", "a"), (r"\p{N}", "0")]:
        ids = tiktoken.Encoding(kind, pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)
        there |= dict.fromkeys(bytes(ids).decode(), sign)
        here |= dict.fromkeys(regex.findall(kind, every), sign)
    return {ord(c): there.get(c, "!") for c in here.keys() | there.keys() if here.get(c) != there.get(c)}


_CUT = regex.compile(PATTERN)
_BEYOND_LATIN = regex.compile("[^\0-\u024F]")


def _pieces(text: str) -> list[str]:
    if text.isascii() or not _BEYOND_LATIN.search(text) or _disputed().keys().isdisjoint(map(ord, set(text))):
        return _CUT.findall(text)
    return [text[m.start() : m.end()] for m in _CUT.finditer(text.translate(_disputed()))]


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))


def _ids_of(
    batches: Iterator[pa.RecordBatch], byte_ids: np.ndarray, joins: tuple[np.ndarray, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(batches):
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__  # a new piece gets the next number
        texts = []
        for batch in block:
            for text in batch.column("text"):
                pieces = _pieces(text.as_py() or "")
                texts.append(np.fromiter(map(numbers.__getitem__, pieces), np.int32, len(pieces)))
        tokens, first, count = _tokens_of(list(map(str.encode, numbers)), byte_ids, joins)
        done = 0
        for batch in block:
            own = texts[done : done + batch.num_rows]
            done += batch.num_rows
            pieces = np.concatenate(own)
            n = count[pieces]
            ends = np.concatenate([[0], np.cumsum(n)])
            places = np.arange(ends[-1]) + np.repeat(first[pieces] - ends[:-1], n)
            lengths = np.diff(ends[np.concatenate([[0], np.cumsum(list(map(len, own)))])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(tokens[places], lengths)], ["doc_id", "ids"])


def _tokens_of(
    pieces: list[bytes], byte_ids: np.ndarray, joins: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`_merged` of any number of pieces, some at a time."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths)
    tokens, first, count = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    begin = held = 0
    while begin < len(pieces):
        end = max(int(np.searchsorted(ends, ends[begin] + _ROUND_BYTES)), begin + 1)
        ids = byte_ids[np.frombuffer(b"".join(pieces[begin:end]), np.uint8)]
        found, places, counts = _merged(ids, lengths[begin:end], joins)
        tokens.append(found)
        first.append(places + held)
        count.append(counts)
        begin, held = end, held + len(found)
    return np.concatenate(tokens), np.concatenate(first), np.concatenate(count)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    block, held = [], 0
    for batch in in_slices(batches):
        block.append(batch)
        held += batch.nbytes
        if held >= _BLOCK_BYTES:
            yield block
            block, held = [], 0
    if block:
        yield block


def _bytes_of(batches: Iterator[pa.RecordBatch], ranks_file: str) -> Iterator[pa.RecordBatch]:
    token = {rank: data for data, rank in _ranks(ranks_file).items()}
    for batch in batches:
        for i in range(0, batch.num_rows, 500):
            part = batch.slice(i, 500)
            data = [b"".join(map(token.__getitem__, ids.values.to_numpy().tolist() if ids.is_valid else [])) for ids in part.column("ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(data, pa.binary())], ["doc_id", "ids", "bytes"])
