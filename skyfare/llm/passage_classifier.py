"""Document quality by attention over passages.

A document is a bag of passages of ``PASSAGE_WORDS`` words. Each passage is
encoded from the shape of its text (kinds of characters, lengths and repeats of
words). A gated attention layer learns from document labels alone which passages
matter; the attention-weighted mean of the encoded passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import BLANKS, prepare, slices, texts_of
from .hashing import word_hashes

PASSAGE_WORDS = 64
#: Most labelled documents that a model is fitted on.
SAMPLE_DOCUMENTS = 8000
#: Kinds of characters whose share in a passage is measured.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"-()?", "!", "#$%&*+/<=>@[]^_`{|}~\\")
_HIDDEN, _STEPS, _RATE = 16, 250, 0.03


class Model(NamedTuple):
    """Scaling of the features and the weights of the layers."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]


def encode_passages(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, a row for each, and the number of passages of each text (1 if it has no word)."""
    hashes, counts = word_hashes(texts)
    data = np.frombuffer(b" ".join([*(t.encode("utf-8", "surrogatepass") for t in texts), b""]), np.uint8)
    blank = np.zeros(256, bool)
    blank[[ord(c) for c in BLANKS]] = True
    edges = np.flatnonzero(np.diff(blank[data], prepend=True))
    start, end = edges[::2], edges[1::2]
    passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    before = np.cumsum(counts) - counts
    which = np.repeat(np.arange(len(texts)), passages)
    order = np.arange(len(which)) - np.repeat(np.cumsum(passages) - passages, passages)
    first = before[which] + order * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, (before + counts)[which])
    words = np.maximum(last - first, 0)
    full = words > 0
    out = np.zeros((len(which), len(KINDS) + 4))
    if not full.any():
        return out, passages
    low, high = start[first[full]], end[last[full] - 1]
    size = (high - low).astype(float)
    for k, kind in enumerate(KINDS):
        table = np.zeros(256, np.int32)
        table[[ord(c) for c in kind]] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        out[full, k] = (sums[high] - sums[low]) / size
    same = np.concatenate([[0], np.cumsum(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)) == 0)])
    out[full, -4] = (same[last[full]] - same[np.minimum(first[full] + 1, last[full])]) / words[full]
    passage_of = np.repeat(np.flatnonzero(full), words[full])
    keys = np.sort((passage_of.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
    distinct = np.bincount((keys[np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0] >> np.uint64(40)).astype(np.int64),
                           minlength=len(which))
    out[full, -3] = distinct[full] / words[full]
    out[full, -2] = np.log(size / words[full])
    out[full, -1] = np.log1p(words[full])
    return out, passages


def _forward(model: Model, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
    w = model.weights
    x = (features - model.mean) / model.scale
    starts = np.cumsum(passages) - passages
    encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
    content, gate = np.tanh(encoded @ w["content"]), 1 / (1 + np.exp(-encoded @ w["gate"]))
    weight = (content * gate) @ w["attend"]
    weight = np.exp(weight - np.repeat(np.maximum.reduceat(weight, starts), passages))
    weight /= np.repeat(np.add.reduceat(weight, starts), passages)
    pooled = np.add.reduceat(encoded * weight[:, None], starts)
    score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_bias"], -30, 30)))
    return locals()


def score_documents(model: Model, features: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """The score of each document, from 0 to 1."""
    return _forward(model, features, passages)["score"]


def fit_model(features: np.ndarray, passages: np.ndarray, labels: np.ndarray, seed: int = 1) -> Model:
    """Fit all layers by gradient descent (Adam) on the cross-entropy; both labels weigh the same."""
    draw = np.random.default_rng(seed).normal
    d, h = features.shape[1], _HIDDEN
    weights = {"encode": draw(0, d ** -0.5, (d, h)), "encode_bias": np.zeros(h), "content": draw(0, h ** -0.5, (h, h)),
               "gate": draw(0, h ** -0.5, (h, h)), "attend": draw(0, h ** -0.5, h), "score": draw(0, h ** -0.5, h),
               "score_bias": np.zeros(())}
    model = Model(features.mean(0), features.std(0) + 1e-3, weights)
    share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step in range(1, _STEPS + 1):
        f = _forward(model, features, passages)
        error = (f["score"] - labels) * importance
        pooled_error = np.repeat(error[:, None] * weights["score"], passages, axis=0)
        pull = (f["encoded"] * pooled_error).sum(1)
        attention = f["weight"] * (pull - np.repeat(np.add.reduceat(f["weight"] * pull, f["starts"]), passages))
        through = attention[:, None] * weights["attend"]
        content = through * f["gate"] * (1 - f["content"] ** 2)
        gate = through * f["content"] * f["gate"] * (1 - f["gate"])
        encoded = pooled_error * f["weight"][:, None] + content @ weights["content"].T + gate @ weights["gate"].T
        encoded *= 1 - f["encoded"] ** 2
        slopes = {"encode": f["x"].T @ encoded, "encode_bias": encoded.sum(0), "content": f["encoded"].T @ content,
                  "gate": f["encoded"].T @ gate, "attend": (f["content"] * f["gate"]).T @ attention,
                  "score": f["pooled"].T @ error, "score_bias": error.sum()}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * weights[k]
            m, v = moments[k]
            m, v = moments[k] = (0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2)
            weights[k] = weights[k] - _RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def held_out(doc_id: str = "doc_id"):
    """Whether a document belongs to the fifth that is never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Model:
    """Fit a model on at most ``most`` labelled documents, drawn by the hash of their id.

    A document needs one label, 0 or 1; ids with other or differing labels are
    left out. With no labelled document of one kind, all scores are near the
    label that there is.
    """
    prepare(docs.sparkSession)
    known = (labels.filter("quality in (0, 1) and doc_id is not null").groupBy(F.col("doc_id").alias("labelled"))
             .agg(F.min("quality").alias("label"), F.max("quality").alias("other")).filter("label = other")
             .filter(~held_out("labelled")).orderBy(F.xxhash64("labelled"), "labelled").limit(most))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            features, passages = encode_passages(texts_of(batch, "text"))
            rows = np.split(features.astype("<f4"), np.cumsum(passages)[:-1])
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                                             ["label", "features"])

    sample = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("labelled")).select(
        F.col("label").cast("int").alias("label"), "text")
    rows = sample.mapInArrow(encode, "label int, features binary").limit(2 * most).collect()
    if not rows:
        rows = [{"label": 1, "features": encode_passages([""])[0].astype("<f4").tobytes()}]
    width = len(KINDS) + 4
    bags = [np.frombuffer(r["features"], "<f4").reshape(-1, width).astype(float) for r in rows]
    return fit_model(np.concatenate(bags), np.array([len(b) for b in bags]), np.array([r["label"] for r in rows], float))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) of every whole text; null and empty texts are one passage without words."""
    prepare(docs.sparkSession)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = score_documents(model, *encode_passages(texts_of(batch, "text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rate, "doc_id long, score double")
