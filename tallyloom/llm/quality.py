"""Quality of documents by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Every passage is
encoded from the way its characters follow each other; gated attention learns
which passages speak for or against a document; the weighted passage vector is
scored.  A page that is fine but for one spoilt part is so told from a clean
one, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.expressions import whole_row
from tallyloom.llm.staging import tidy
from tallyloom.llm.words import text_blocks, word_hashes
from tallyloom.sources.tables import read_table

PASSAGE_BYTES = 512
# Character classes: other, space, line break, digit, upper case, lower case, sentence mark, beyond ASCII.
_CLASS = np.zeros(256, np.uint8)
_CLASS[[9, 11, 12, 32]] = 1
_CLASS[[10, 13]] = 2
_CLASS[48:58] = 3
_CLASS[65:91] = 4
_CLASS[97:123] = 5
_CLASS[[33, 34, 39, 40, 41, 44, 45, 46, 58, 59, 63]] = 6
_CLASS[128:] = 7
_PAIRS = 64
FEATURES = _PAIRS + 1


def passages(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts: passage vectors, and how many passages each text has.

    A vector holds the square roots of the shares of all pairs of neighbouring
    character classes, and that of words that repeat the word before.  An empty
    or NULL text is one passage of zeros.
    """
    for _, data, offsets in text_blocks(texts):
        counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
        starts = np.cumsum(counts) - counts
        place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        bag = np.repeat(starts, np.diff(offsets)) + place // PASSAGE_BYTES
        kind = _CLASS[data]
        pairs = bag * _PAIRS + kind * np.int64(8)
        pairs[1:] += kind[:-1]
        x = np.bincount(pairs, minlength=counts.sum() * _PAIRS).reshape(-1, _PAIRS)
        words, begins = word_hashes(data, offsets)
        again = bag[begins[1:][words[1:] == words[:-1]]]
        again = np.bincount(again, minlength=len(x)) / np.maximum(1, np.bincount(bag[begins], minlength=len(x)))
        x = np.column_stack([x / np.maximum(1, x.sum(1, keepdims=True)), again])
        yield np.sqrt(x).astype(np.float32), counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and a logistic output on the attended vector."""

    def __init__(self, hidden: int = 24, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, hidden), "encode_0": (hidden,), "look": (hidden, hidden),
                  "gate": (hidden, hidden), "attend": (hidden,), "out": (hidden,), "out_0": ()}
        self.w = {k: rng.normal(0, 1 / np.sqrt(max(1, s[0] if s else 1)), s) * (not k.endswith("_0"))
                  for k, s in shapes.items()}

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> tuple:
        w, starts = self.w, np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        look, gate = np.tanh(h @ w["look"]), _sigmoid(h @ w["gate"])
        weight = np.exp(np.clip((look * gate) @ w["attend"], -30, 30))
        weight /= np.repeat(np.add.reduceat(weight, starts), counts)
        bag = np.add.reduceat(weight[:, None] * h, starts)
        return h, look, gate, weight, bag, _sigmoid(bag @ w["out"] + w["out_0"])

    def score(self, x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document."""
        return self._forward(x, counts)[-1]

    def _gradients(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.w, np.cumsum(counts) - counts
        h, look, gate, weight, bag, score = self._forward(x, counts)
        d_out = (score - labels) / len(labels)
        d_bag = np.repeat(d_out[:, None] * w["out"], counts, axis=0)
        d_weight = (h * d_bag).sum(1)
        d_logit = weight * (d_weight - np.repeat(np.add.reduceat(weight * d_weight, starts), counts))
        d_both = d_logit[:, None] * w["attend"]
        d_look, d_gate = d_both * gate * (1 - look ** 2), d_both * look * gate * (1 - gate)
        d_h = (weight[:, None] * d_bag + d_look @ w["look"].T + d_gate @ w["gate"].T) * (1 - h ** 2)
        return {"encode": x.T @ d_h, "encode_0": d_h.sum(0), "look": h.T @ d_look, "gate": h.T @ d_gate,
                "attend": (look * gate).T @ d_logit, "out": bag.T @ d_out, "out_0": d_out.sum()}

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, steps: int = 2000, batch: int = 128,
            rate: float = 0.01, decay: float = 1e-4, seed: int = 7) -> AttentionModel:
        """Adam on random batches of documents."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.w.items()}
        square = {k: np.zeros_like(v) for k, v in self.w.items()}
        for step in range(1, steps + 1 if bags else 0):
            pick = rng.integers(0, len(bags), batch)
            found = self._gradients(np.concatenate([bags[i] for i in pick]), np.array([len(bags[i]) for i in pick]),
                                    labels[pick])
            now = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in found.items():
                g = g + decay * self.w[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.w[k] = self.w[k] - now * (mean[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
        return self


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept from training: a quarter of all, by a checksum of the id (NULL: as an empty id)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def train_quality(docs: DataFrame, labels: DataFrame, max_documents: int = 8000) -> AttentionModel:
    """Fit the model on at most ``max_documents`` labelled documents that aren't held out.

    The sample is taken by a hash of the id; all passages of a sampled text are
    used.  Several labels of one id count as their mean, NULL labels and labels
    without a document not at all.  Without any label all scores are near one half.
    """
    chosen = (labels.where(~held_out() & F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.avg("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for x, counts in passages(batch.column(1)):
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(counts)), batch.column(2).slice(at, len(counts)),
                     pa.array([x[a:b].tobytes() for a, b in zip(ends - counts, ends)], pa.binary())],
                    names=["doc_id", "quality", "passages"])
                at += len(counts)

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
            .mapInArrow(tidy(encode), "doc_id long, quality double, passages binary")
            .toPandas().sort_values(["doc_id", "passages"]))
    bags = [np.frombuffer(p, np.float32).reshape(-1, FEATURES) for p in rows["passages"]]
    return AttentionModel().fit(bags, rows["quality"].to_numpy(float))


def with_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``docs`` plus ``score``: how likely each whole text is of good quality, 0 to 1."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.score(x, counts) for x, counts in passages(texts)] or [np.empty(0)]),
                        pa.float64())

    return docs.withColumn("score", score("text"))


def score_quality(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Quality of all ``documents``, learnt from ``labels``: ``doc_id``, ``held_out``, ``score``, ``predicted``."""
    docs = read_table(spark, folder, "documents")
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return with_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` whose score reaches ``threshold``, with all their columns.

    NULL and empty texts are scored as one passage without letters; repeated rows are judged each.
    """
    scored = with_quality(docs.select(whole_row(docs).alias("row"), "text"), train_quality(docs, labels))
    return scored.where(F.col("score") >= threshold).select("row.*")
