"""Text quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label. Every passage is encoded; a gate learns which
passages tell the label, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from subledger.llm.hashing import PrefixHash, chunks, words
from subledger.llm.texts import cut_lineage, texts

PASSAGE_BYTES = 1024
PAIRS = 512
FEATURES = PAIRS + 3


def encode_passages(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of ``PASSAGE_BYTES``, and the row of the text each is from. An empty text has one.

    Features are the frequencies of hashed byte pairs, the shares of different words and of words that
    repeat the one before, and the passage's length.
    """
    sizes = np.diff(starts)
    n = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    row = np.repeat(np.arange(len(sizes)), n)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    begin = starts[row] + nth * PASSAGE_BYTES
    length = np.minimum(starts[row + 1] - begin, PASSAGE_BYTES)
    passage = np.repeat(np.arange(len(row)), length)
    features = np.zeros((len(row), FEATURES), np.float32)
    if len(data):
        code = data.astype(np.uint32) * np.uint32(40503)
        code[:-1] += data[1:].astype(np.uint32) * np.uint32(30011)
        cell = passage * PAIRS + (code >> np.uint32(4)) % np.uint32(PAIRS)
        pairs = np.bincount(cell, minlength=len(row) * PAIRS).reshape(-1, PAIRS)
        features[:, :PAIRS] = np.sqrt(pairs / np.maximum(length, 1)[:, None])
        first, last, _ = words(data, starts)
        word, home = PrefixHash(data).between(first, last), passage[first]
        count = np.maximum(np.bincount(home, minlength=len(row)), 1)
        order = np.lexsort((word, home))
        new = np.ones(len(word), bool)
        new[1:] = (word[order][1:] != word[order][:-1]) | (home[order][1:] != home[order][:-1])
        features[:, PAIRS] = np.bincount(home[order][new], minlength=len(row)) / count
        again = np.zeros(len(word), bool)
        again[1:] = (word[1:] == word[:-1]) & (home[1:] == home[:-1])
        features[:, PAIRS + 1] = np.bincount(home[again], minlength=len(row)) / count
    features[:, PAIRS + 2] = np.log1p(length)
    return features, row


@dataclass
class AttentionModel:
    """Weights of the encoder (``w``, ``b``), the gated attention (``v``, ``u``, ``a``) and the classifier (``c``, ``d``)."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, features: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each bag; ``row`` ascends and has no gaps."""
        return forward(self.weights, (features - self.mean) / self.scale, np.flatnonzero(np.r_[True, row[1:] != row[:-1]]), row)[0]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def forward(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, row: np.ndarray) -> tuple:
    """Scores of the bags, with what the gradients need. ``first``: each bag's first passage."""
    h = np.tanh(x @ p["w"] + p["b"])
    g, s = np.tanh(h @ p["v"]), sigmoid(h @ p["u"])
    e = (g * s) @ p["a"]
    e = np.exp(e - np.maximum.reduceat(e, first)[row])
    attention = e / np.add.reduceat(e, first)[row]
    bag = np.add.reduceat(attention[:, None] * h, first)
    return sigmoid(bag @ p["c"] + p["d"]), h, g, s, attention, bag


def gradients(p: dict[str, np.ndarray], x: np.ndarray, first: np.ndarray, row: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy."""
    score, h, g, s, attention, bag = forward(p, x, first, row)
    error = (score - label) / len(label)
    to_bag = (error[:, None] * p["c"])[row]
    pull = (h * to_bag).sum(axis=1)
    e = attention * (pull - np.add.reduceat(attention * pull, first)[row])
    gate = e[:, None] * p["a"]
    to_v, to_u = gate * s * (1 - g**2), gate * g * s * (1 - s)
    to_h = (attention[:, None] * to_bag + to_v @ p["v"].T + to_u @ p["u"].T) * (1 - h**2)
    return {"w": x.T @ to_h, "b": to_h.sum(axis=0), "v": h.T @ to_v, "u": h.T @ to_u, "a": (g * s).T @ e,
            "c": bag.T @ error, "d": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, epochs: int = 30, batch: int = 128, seed: int = 7) -> AttentionModel:
    """Learn from bags of passage features by Adam with some weight decay."""
    random = np.random.default_rng(seed)
    every = np.concatenate(bags)
    # Some columns at a time, as numpy copies what it takes the deviation of.
    mean, scale = every.mean(axis=0), np.concatenate([part.std(axis=0) for part in np.array_split(every, 8, axis=1)]) + 1e-2
    every -= mean
    every /= scale
    bags = np.split(every, np.cumsum([len(b) for b in bags])[:-1])
    shapes = {"w": (FEATURES, width), "v": (width, width), "u": (width, width), "a": (width,), "c": (width,)}
    p = {k: random.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shapes.items()}
    p |= {"b": np.zeros(width, np.float32), "d": np.zeros(1, np.float32)}
    first_moment, second_moment, step = {k: 0.0 for k in p}, {k: 0.0 for k in p}, 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            n = np.array([len(bags[i]) for i in chosen])
            x, row = np.concatenate([bags[i] for i in chosen]), np.repeat(np.arange(len(n)), n)
            step += 1
            for k, g in gradients(p, x, np.cumsum(n) - n, row, labels[chosen]).items():
                g = g + 1e-4 * p[k]
                first_moment[k] = 0.9 * first_moment[k] + 0.1 * g
                second_moment[k] = 0.999 * second_moment[k] + 0.001 * g**2
                rate = 0.003 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                p[k] = (p[k] - rate * first_moment[k] / (np.sqrt(second_moment[k]) + 1e-8)).astype(np.float32)
    return AttentionModel(mean.astype(np.float32), scale.astype(np.float32), p)


def undecided() -> AttentionModel:
    """A model that scores every text one half."""
    none = np.zeros((1, FEATURES), np.float32)
    model = fit([none], np.zeros(1, np.float32), epochs=0)
    model.weights["c"][:] = 0
    return model


def train(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id", text_col: str = "text",
    max_documents: int = 6000, max_passages: int = 200_000,
) -> AttentionModel:
    """Learn ``label_col`` (1 or 0) from the labelled documents.

    At most ``max_documents`` of them are used, chosen by a hash of their id, each with all its passages. They end
    where they would exceed ``max_passages`` together (some 2 KB each), which bounds the memory of the task that
    learns however long texts are; one that has over a hundredth of these itself isn't learnt from. Only the weights
    are sent to the driver. Null
    labels don't count, and of repeated ones the largest does. Without any label every text scores one half.
    """
    given = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("labelled"))
    chosen = given.agg(F.max(label_col).cast("int").alias("label")).orderBy(F.xxhash64("labelled"), "labelled").limit(max_documents)
    rows = texts(docs, id_col, text_col).where(F.octet_length("text") <= max_passages // 100 * PASSAGE_BYTES)
    rows = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for ids, data, starts in chunks(batch[0], batch[1]):
                features, row = encode_passages(data, starts)
                ends = np.searchsorted(row, np.arange(len(ids) + 1))
                own = [features[a:b].tobytes() for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(ids), batch[2].slice(at, len(ids)), pa.array(own, pa.binary())],
                                                 ["doc_id", "label", "bag"])
                at += len(ids)

    encoded = cut_lineage(rows.select("doc_id", "text", "label").mapInArrow(encode, "doc_id long, label int, bag binary"))
    # One row for each chosen document, so a single window is enough.
    so_far = F.sum(F.octet_length("bag")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    sizes = encoded.select("doc_id", "label", "bag", so_far.alias("so_far"))
    found = sizes.where(F.col("so_far") <= max_passages * FEATURES * 4).drop("so_far").coalesce(1).sortWithinPartitions("doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags, given = [], []
        for batch in batches:
            bags += [np.frombuffer(b.as_buffer(), np.float32).reshape(-1, FEATURES) for b in batch["bag"]]
            given += batch["label"].to_pylist()
        if bags:
            model = fit(bags, np.array(given, np.float32))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    learnt = found.mapInArrow(learn, "model binary").first()
    return pickle.loads(learnt["model"]) if learnt else undecided()


def score_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability of label 1 for every whole text: ``doc_id``, ``score``.

    A null text scores as an empty one. Rows without an id are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, starts in chunks(batch[0], batch[1]):
                scores = shared.value.score(*encode_passages(data, starts)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(scores)], ["doc_id", "score"])

    return texts(docs, id_col, text_col).where("doc_id IS NOT NULL").mapInArrow(score, "doc_id long, score double")


def drop_low_quality(docs: DataFrame, model: AttentionModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns, without the documents that score below one half."""
    low = score_quality(docs, model, id_col, text_col).where("score < 0.5").select(F.col("doc_id").alias("__low"))
    return docs.join(low.distinct(), F.col(id_col) == F.col("__low"), "left_anti")
