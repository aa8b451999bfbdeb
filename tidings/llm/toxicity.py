"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its lower-cased words and their stems, hashed to buckets. Besides a weight the
machine learns a short vector per bucket; the dot product of two vectors is the weight
of both terms together, such as an insult next to the mention of a group, which a sum
of single weights can't express.

The machine is fitted on at most ``MAX_ROWS`` labelled rows, chosen by a hash of the
id, and on every bucket that ``MIN_TEXTS`` of them have. A bucket enters with a strength:
full for those that tell the labels apart by themselves or that most texts have, less for
rare ones, whose many chance matches would drown the others. Every text is then
scored whole. Null texts count as empty and get the score of a text without terms;
rows without a label are ignored in fitting; without any labelled row every score is
low. Rows that repeat an id are scored one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import table, text_bytes

MAX_ROWS = 20_000
BUCKETS = 1 << 20
MIN_TEXTS = 3
FACTORS = 4
#: Strength of a rare bucket that says nothing by itself.
LEAST_STRENGTH = 0.1
#: Longer words also count by their first bytes, which other forms of the word share.
STEM_BYTES = 5
#: Weight of a toxic row, as they are rare.
POSITIVE_WEIGHT = 3
#: Capitals to lower case, ASCII punctuation to spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def buckets_of(text: bytes) -> np.ndarray:
    """The distinct buckets of a text's words and of their stems."""
    words = set(text.translate(PLAIN).split())
    terms = words | {w[:STEM_BYTES] + b"-" for w in words if len(w) > STEM_BYTES}
    return np.unique(np.fromiter(map(zlib.crc32, terms), np.int64, len(terms)) % BUCKETS)


@dataclass
class FactorizationMachine:
    slot: np.ndarray  # of each bucket: its row in the weights or -1
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, buckets: np.ndarray) -> float:
        rows = self.slot[buckets]
        rows = rows[rows >= 0]
        v = self.vectors[rows]
        z = self.bias + self.weights[rows].sum() + ((v.sum(0) ** 2).sum() - (v ** 2).sum()) / 2
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def strengths(seen: np.ndarray, positive: np.ndarray, rows: int, share: float) -> np.ndarray:
    """From 0 to 1 per bucket: by how many standard deviations (3 to 6) its share of positive
    rows is off the overall ``share``, or by how many of the rows have it."""
    distance = np.abs(positive - seen * share) / np.sqrt(seen * share * (1 - share))
    return np.maximum(np.clip((distance - 3) / 3, LEAST_STRENGTH, 1), np.sqrt(seen / rows))


def fit(texts: list[np.ndarray], labels: np.ndarray, factors: int = FACTORS, epochs: int = 20, rows: int = 256,
        rate: float = 0.03, decay: float = 3e-3, seed: int = 1) -> FactorizationMachine:
    """Fit to the buckets and 0/1 labels of texts: logistic loss, Adam on batches of ``rows``."""
    y = np.asarray(labels, np.float32)
    n, positive = len(y), float(y.sum())
    prior = (positive + 1) / (n + 10)
    flat = np.concatenate([*texts, np.array([], np.int64)]).astype(np.int64)
    seen = np.bincount(flat, minlength=BUCKETS)
    hits = np.bincount(flat, np.repeat(y, [len(t) for t in texts]), BUCKETS)
    chosen = np.flatnonzero(seen >= MIN_TEXTS)
    # Slot 0 is a term that every text has; its weight is the bias.
    slot = np.zeros(BUCKETS, np.int32)
    slot[chosen] = np.arange(1, len(chosen) + 1)
    share = min(max(positive / max(n, 1), 1e-6), 1 - 1e-6)
    strength = np.append(1, strengths(seen[chosen], hits[chosen], max(n, 1), share)).astype(np.float32)
    terms = [np.append(0, (s := slot[t])[s > 0]) for t in texts]

    rng = np.random.default_rng(seed)
    w, v = np.zeros(len(strength), np.float32), rng.normal(0, 0.05, (len(strength), factors)).astype(np.float32)
    w[0], v[0] = np.log(prior / (1 - prior)), 0
    params, step = [w, v], 0
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for _ in range(epochs):
        order = rng.permutation(n)
        for batch in (order[i:i + rows] for i in range(0, n, rows)):
            sizes = np.array([len(terms[i]) for i in batch])
            at, start = np.concatenate([terms[i] for i in batch]), np.cumsum(sizes) - sizes
            x, own = strength[at], v[at] * strength[at][:, None]
            s = np.add.reduceat(own, start)
            z = np.add.reduceat(w[at] * x, start) + ((s ** 2).sum(1) - np.add.reduceat((own ** 2).sum(1), start)) / 2
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y[batch]) * (1 + (POSITIVE_WEIGHT - 1) * y[batch]) / len(batch)
            error = np.repeat(error, sizes) * x
            pull = error[:, None] * (np.repeat(s, sizes, axis=0) - own)
            grads = [np.bincount(at, error, len(w)) + decay * w,
                     np.stack([np.bincount(at, pull[:, k], len(w)) for k in range(factors)], 1) + decay * v]
            grads[0][0] -= decay * w[0]
            grads[1][0] = 0
            step += 1
            for p, g, m, q in zip(params, grads, means, squares):
                m += 0.1 * (g - m)
                q += 0.01 * (g * g - q)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(q / (1 - 0.99 ** step)) + 1e-5)
    return FactorizationMachine(slot - 1, float(w[0]), (w * strength)[1:], (v * strength[:, None])[1:])


def fit_on(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           label_col: str = "toxic", max_rows: int = MAX_ROWS) -> FactorizationMachine:
    """Fit on the documents that have a label, at most ``max_rows`` of them."""
    few = labels.select(F.col(id_col).alias("__id"), F.col(label_col).cast("double").alias("__label")).dropna() \
        .orderBy(F.xxhash64("__id"), "__id").limit(max_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [buckets_of(t).astype(np.int32).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "buckets"])

    rows = docs.select(F.col(id_col).alias("__id"), text_bytes(text_col).alias("__text")).join(
        F.broadcast(few), "__id").select("__label", "__text").mapInArrow(
        features, "label double, buckets binary").collect()
    rows.sort()
    return fit([np.frombuffer(r.buckets, np.int32) for r in rows], np.array([r.label for r in rows]))


def score_texts(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Per document its score from 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.score(buckets_of(t)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_bytes(text_col).alias("text")).mapInArrow(score, f"`{id_col}` {kind}, score double")


def held_out(id_col: str, folds: int = 5) -> Column:
    """Whether a row is kept from fitting: one in ``folds``, by a checksum of the id."""
    return F.crc32(F.col(id_col).cast("string")) % folds == 0


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, fitted on four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    machine = fit_on(docs, table(spark, data_dir, "labels").where(~held_out("doc_id")))
    return score_texts(docs, machine).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
