"""How much more a document resembles chosen text than text in general.

Two word models, of one target and of the background that it is part of,
share one vocabulary. Each predicts every word from the one before it. A
document's score is the difference of their losses for each word: the higher,
the more it reads like the target.

The models know every word and pair of words that comes up more than once,
however many there are, so no task can hold them. Documents are dealt into
blocks and the range of word hashes into shards. A block sends each shard
the words and pairs it has there, once each and with their numbers; the shard adds up
all blocks and answers with the totals, in the order in which it was asked. What
travels is one packed array for each block and shard, and a word that is
everywhere counts once in a block, so no shard is hot. Blocks and shards have
a fixed size; their number grows with the text. Where there are so many shards that a
block has only a few words for each, the arrays save nothing over single rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billcycle.llm.storage import saved
from billcycle.llm.words import NOT_SPACE, Words, hashed_words

#: Rarer words and pairs than this are chance.
LEAST_COUNT = 2
#: How far a pair's own count is believed, beside that of its second word.
PAIR_WEIGHT = 0.7
#: Bytes of text for each block of documents and for each shard of the models. Scores don't depend on them.
BLOCK_BYTES = 4 << 20
SHARD_BYTES = 8 << 20
#: Losses are added up in whole parts of a nat, so that sums don't depend on their order.
PARTS = 1 << 24
#: Stands in the place of a word before the first of a text. Keys of words are even, all others odd.
_START = np.uint64(1)
#: Bytes of a key that are sent. The shard tells the rest: it has more in common the more shards there are.
_SENT = 6
_MODELS = ("background", "target")


def scored(docs: DataFrame, target: Column, background: Column | None = None) -> DataFrame:
    """`doc_id`, `n_words`, `background_loss`, `target_loss` (nats a word) and
    `score`, the first less the second, of every document of `docs` (unique `doc_id`,
    `text`; more columns are ignored).

    `target` and `background` are conditions on `docs` that say which documents each model learns
    from; null is no, and without `background` it learns from all. Words are runs between ASCII
    white space, with A-Z as a-z. Texts without words, null ones too, have losses and score 0."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = 1 + size // BLOCK_BYTES, 1 + size // SHARD_BYTES
    learned = [F.coalesce(c, F.lit(False)).alias(m) for m, c in zip(_MODELS, (F.lit(True) if background is None else background, target), strict=True)]
    dealt = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *learned)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    asked = dealt.groupBy("block").applyInArrow(
        lambda docs: _asked(docs, shards), "block bigint, shard bigint, keys binary, background binary, target binary"
    )
    sums = [f"{kind}_{m}" for kind in ("all", "unknown") for m in _MODELS]
    answers = asked.groupBy("shard").applyInArrow(
        _answered,
        "block bigint, shard bigint, background binary, target binary, words bigint, " + ", ".join(f"{s} bigint" for s in sums),
    )
    answers = saved(answers, "answers")
    whole = answers.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in ("words", *sums)]).first()
    # every known word, and the unknown one, counts once more
    shares = [(whole[f"unknown_{m}"] + 1, whole[f"all_{m}"] + whole["words"] + 1) for m in _MODELS]

    answers = answers.select("block", "shard", *_MODELS)
    losses = dealt.select("block", "doc_id", "text").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda docs, answers: _losses(docs, answers, shares), "doc_id bigint, n_words bigint, background bigint, target bigint"
    )
    mean = {m: F.col(m) / PARTS / F.greatest("n_words", F.lit(1)) for m in _MODELS}
    return losses.select(
        "doc_id", "n_words", *[mean[m].alias(f"{m}_loss") for m in _MODELS], (mean["background"] - mean["target"]).alias("score")
    )


@dataclass(frozen=True)
class _Block:
    """`keys` of all words, pairs and starts of a block's texts, in order and once each, and
    the place among them of each text's start, each word and each word's pair with the one before it."""

    words: Words
    keys: np.ndarray
    starts: np.ndarray
    own: np.ndarray
    pair: np.ndarray


def _block(docs: pa.Table) -> _Block:
    words = hashed_words(_whole(docs, "text"), NOT_SPACE)
    own = words.hashes & ~_START
    first = words.first[:-1][words.counts > 0]
    before = np.roll(own, 1)
    before[first] = _START
    pair = (before ^ ((own << np.uint64(1)) | (own >> np.uint64(63)))) | _START
    keys, at = np.unique(np.concatenate([np.full(len(first), _START), own, pair]), return_inverse=True)
    return _Block(words, keys, *np.split(at, [len(first), len(first) + len(own)]))


def _whole(table: pa.Table, column: str) -> pa.Array:
    return pa.concat_arrays(table[column].chunks) if table[column].num_chunks else pa.array([], table[column].type)


def _joined(parts: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts.to_pylist()), kind)


def _cut(values: np.ndarray, ends: Iterable[int]) -> pa.Array:
    return pa.array([part.tobytes() for part in np.split(values, ends)], pa.binary())


def _asked(docs: pa.Table, shards: int) -> pa.Table:
    """For each shard the keys that a block has there, and how often its documents for each model have them."""
    block = _block(docs)
    n, high = block.words.counts, np.uint64(32)
    text = np.concatenate([np.flatnonzero(n), *[np.repeat(np.arange(len(n)), n)] * 2])
    at = np.concatenate([block.starts, block.own, block.pair])
    counts = [
        np.bincount(at[_whole(docs, m).to_numpy(zero_copy_only=False)[text]], minlength=len(block.keys)).astype(np.int32) for m in _MODELS
    ]
    shard, first = np.unique(((block.keys >> high) * np.uint64(shards)) >> high, return_index=True)
    sent = block.keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_SENT]
    columns = [_cut(values, first[1:]) if len(first) else pa.array([], pa.binary()) for values in (sent, *counts)]
    place = pa.array(np.full(len(shard), docs["block"][0].as_py(), np.int64))
    return pa.Table.from_arrays([place, pa.array(shard.astype(np.int64)), *columns], ["block", "shard", "keys", *_MODELS])


def _answered(asked: pa.Table) -> pa.Table:
    """For each block the totals of the keys that it sent, 0 for those too rare to be known.
    The first row also has the shard's part of what is known of all words."""
    sent = _joined(asked["keys"], np.uint8).reshape(-1, _SENT)
    keys = np.zeros((len(sent), 8), np.uint8)
    keys[:, :_SENT] = sent
    keys, at = np.unique(keys.view("<u8").ravel(), return_inverse=True)
    totals = [np.bincount(at, _joined(asked[m], np.int32)).astype(np.int64) for m in _MODELS]
    known, word = totals[0] >= LEAST_COUNT, keys & _START == 0
    sums = [np.count_nonzero(known & word), *[t[word].sum() for t in totals], *[t[word & ~known].sum() for t in totals]]
    ends = np.cumsum([len(k) // _SENT for k in asked["keys"].to_pylist()])[:-1]
    rest = np.zeros(asked.num_rows - 1, np.int64)
    return pa.Table.from_arrays(
        [asked["block"], asked["shard"], *[_cut((t * known)[at], ends) for t in totals], *[pa.array(np.append(s, rest)) for s in sums]],
        ["block", "shard", *_MODELS, "words", *[f"{kind}_{m}" for kind in ("all", "unknown") for m in _MODELS]],
    )


def _losses(docs: pa.Table, answers: pa.Table, shares: list[tuple[int, int]]) -> pa.Table:
    """Each text's number of words and its loss by either model, in parts."""
    block, answers = _block(docs), answers.sort_by("shard")
    first = block.words.first
    before = np.roll(block.own, 1)
    before[first[:-1][block.words.counts > 0]] = block.starts
    totals = [_joined(answers[m], np.int64) for m in _MODELS]
    known, losses = totals[0][block.own] > 0, []
    for total, (unknown, size) in zip(totals, shares, strict=True):
        alone = np.where(known, total[block.own] + 1, unknown) / size
        follows = total[block.pair] / np.maximum(total[before], 1)
        parts = np.rint(-np.log(PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * alone) * PARTS).astype(np.int64)
        run = np.concatenate([np.zeros(1, np.int64), np.cumsum(parts)])
        losses.append(run[first[1:]] - run[first[:-1]])
    return pa.Table.from_arrays([_whole(docs, "doc_id"), *map(pa.array, (block.words.counts, *losses))], ["doc_id", "n_words", *_MODELS])
