"""Document quality from how well good and bad text help to compress it.

A Zstandard dictionary is trained on good and another on bad examples. Text
compresses better with the dictionary of its own kind, so the difference of
the two compressed sizes, for each byte of text, tells the kinds apart. A
logistic curve, fitted on examples that the dictionaries have not seen, turns
it into a probability. Sizes also depend on how long and how repetitive a
text is, and the curve allows for both.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billcycle.llm.storage import saved, sent_if_small
from billcycle.llm.words import in_slices

#: Examples of each label that a model is fitted on, at most.
EXAMPLES = 3000
DICTIONARY_BYTES = 112_640
_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text and the curve's weights, the last for 1."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    @cached_property
    def _packers(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=_LEVEL, dict_data=_loaded(d), write_dict_id=False) for d in self.dictionaries]

    def features(self, text: str) -> list[float]:
        data = text.encode()
        bad, good = (len(p.compress(data)) for p in self._packers)
        size = len(data) + 20  # a short text's frame header would count too much
        return [(bad - good) / size, bad / size, np.log(size), 1.0]

    def score(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is good, between 0 and 1."""
        if not texts:
            return np.zeros(0)
        return _curve(np.array([self.features(t) for t in texts]) @ np.array(self.weights))

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "weights": self.weights}


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """A model from `docs` (`doc_id`, `text`) and their `labels` (`doc_id`,
    `label`, 1 for good and 0 for bad; rows with others or null are ignored).

    Up to `examples` documents of each label are used, picked by a hash of
    doc_id, with their whole texts. Spark tasks train the dictionaries on half
    of them and measure the other half; only the results come to the driver. The
    curve weighs them so that both labels count as often as in all of `labels`.
    Without examples of both labels, every score is the share of label 1, 0.5 without any.
    """
    labels = labels.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int")).where("label in (0, 1)")
    total = dict(labels.groupBy("label").count().collect())
    picked = [labels.where(F.col("label") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for q in (0, 1)]
    # at most 2 * examples rows, so that they can go to every task
    texts = docs.join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select(
        "label", "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    texts = saved(texts, "examples")
    number = F.row_number().over(Window.partitionBy("label").orderBy("doc_id"))
    halves = sent_if_small(texts.select("label", "doc_id", (number % 2 == 1).alias("trains")), "halves")
    texts = texts.join(halves, ["label", "doc_id"])
    trained = dict(texts.where("trains").groupBy("label").applyInArrow(_trained, "label int, dictionary binary").collect())
    measured = partial(_measured, model=QualityModel((trained.get(0, b""), trained.get(1, b"")), (0.0,) * 4))
    seen: tuple[list, list] = ([], [])
    for label, features in sorted(texts.where("not trains").mapInArrow(measured, "label int, features array<double>").collect()):
        seen[label].append(features)
    if not all(seen):
        share = (total.get(1, 0) + 1) / (sum(total.values()) + 2)
        return QualityModel((b"", b""), (0.0, 0.0, 0.0, float(np.log(share / (1 - share)))))
    weigh = np.concatenate([np.full(len(x), total[q] / len(x)) for q, x in enumerate(seen)])
    truth = np.repeat([0.0, 1.0], [len(x) for x in seen])
    return QualityModel(measured.keywords["model"].dictionaries, _fitted(np.array([*seen[0], *seen[1]]), truth, weigh / weigh.mean()))


def _trained(rows: pa.Table) -> pa.Table:
    samples = [text.encode() for text in rows.sort_by("doc_id").column("text").to_pylist()]
    return pa.table({"label": rows.column("label")[:1], "dictionary": pa.array([_dictionary(samples)], pa.binary())})


def _measured(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        features = [[float(f) for f in model.features(text)] for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(features, pa.list_(pa.float64()))], ["label", "features"])


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """`doc_id` and `score` of every document of `docs` (`doc_id`, `text`; more
    columns are ignored). Null texts count as empty; an empty table gives an empty result."""
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_scores, model=model), "doc_id bigint, score double"
    )


def good_documents(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The rows of `docs` that score at least `least`, with the columns they have."""
    kept = partial(_kept, model=model, least=least)
    return docs.mapInArrow(kept, docs.schema)


def _loaded(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    loaded = zstandard.ZstdCompressionDict(dictionary)
    if dictionary:
        loaded.precompute_compress(level=_LEVEL)
    return loaded


def _dictionary(samples: list[bytes]) -> bytes:
    """Trained on the samples, or, where they are too few for that, their text."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [s for s in samples if len(s) >= 8]).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:DICTIONARY_BYTES]


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fitted(x: np.ndarray, truth: np.ndarray, weigh: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small penalty on scaled weights."""
    scale = np.maximum(x.std(axis=0), 1e-6)
    scale[-1] = 1
    z, w, calm = x / scale, np.zeros(x.shape[1]), 1e-2 * np.eye(x.shape[1])
    for _ in range(50):
        p = _curve(z @ w)
        step = np.linalg.solve((z * (weigh * p * (1 - p))[:, None]).T @ z + calm, z.T @ (weigh * (truth - p)) - calm @ w)
        w += step / max(1.0, float(np.abs(step).max()) / 5)
    return tuple((w / scale).tolist())


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        scores = model.score([t or "" for t in batch.column("text").to_pylist()])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def _kept(batches: Iterator[pa.RecordBatch], model: QualityModel, least: float) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        yield batch.filter(pa.array(model.score([t or "" for t in batch.column("text").to_pylist()]) >= least))
