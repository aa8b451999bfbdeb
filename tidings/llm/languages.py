"""Language of texts from hyperdimensional profiles.

Every letter has a random vector of ones and minus ones. An n-gram binds the vectors of
its three letters by multiplication, each rotated by its place, so that the order counts.
A text's vector is the sum of its n-grams' vectors, one n-gram around each letter; a
language's profile is the sum of the vectors, at equal length, of all texts marked with it.
A text gets the language whose profile has the largest cosine with it, after the part that
all profiles share has been taken off both sides.

Profiles come from every text with a language; they are whole numbers, so their sum doesn't
depend on the order of the texts. Only one profile per language reaches the driver.

Letters count in lower case, all other characters as one kind of gap. Null texts and texts
without a letter get ``UNKNOWN`` and the score 0, as do all texts if no text has a
language. Very long texts are read in pieces. Ties go to the language that sorts first.
Rows that repeat an id are judged one by one, other columns are ignored whatever their
names, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import table
from tidings.llm.hashing import MULTIPLIER, mixed
from tidings.llm.toxicity import held_out

#: Length of the vectors.
SIZE = 1024
#: Characters and texts whose vectors are computed at once.
PIECE, TEXTS = 1 << 16, 128
#: Different n-grams whose vectors are held at once.
GRAMS = 4096
#: Length of a text's vector within a profile.
UNIT = 1 << 16
UNKNOWN = "und"
GAP = ord(" ")


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(codes: np.ndarray, size: int = SIZE) -> np.ndarray:
    """A vector of ones and minus ones for each character code, always the same."""
    seeds = (codes.astype(np.uint64)[:, None] + np.uint64(1)) * np.uint64(MULTIPLIER) + \
        np.arange(size // 64, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)
    bits = np.unpackbits(mixed(mixed(seeds)).view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def _pieces(texts: list[str | None]) -> Iterator[list[tuple[int, str]]]:
    """Texts with a gap on both sides, as groups of pieces that overlap by two characters."""
    group, held = [], 0
    for at, text in enumerate(texts):
        text = f" {(text or '').lower()} "
        for start in range(0, len(text) - 2, PIECE):
            group.append((at, text[start:start + PIECE + 2]))
            held += len(group[-1][1])
            if held >= PIECE or len(group) == TEXTS:
                yield group
                group, held = [], 0
    if group:
        yield group


def text_vectors(texts: list[str | None], size: int = SIZE) -> np.ndarray:
    """The summed n-gram vectors of each text; zeros for a text without a letter."""
    out = np.zeros((len(texts), size), np.float32)
    for group in _pieces(texts):
        codes = np.frombuffer("".join(t for _, t in group).encode("utf-32-le"), np.uint32)
        letter = _letters()[codes]
        codes = np.where(letter, codes, GAP).astype(np.uint64)
        lengths = np.array([len(t) for _, t in group])
        ends = np.cumsum(lengths)
        letter[ends - 1] = letter[ends - lengths] = False  # they belong to the next piece or are gaps
        at = np.flatnonzero(letter)
        owner = np.repeat(np.arange(len(group)), lengths)[at]
        grams, gram = np.unique(codes[at - 1] << 42 | codes[at] << 21 | codes[at + 1], return_inverse=True)
        counts = np.bincount(owner * len(grams) + gram, minlength=len(group) * len(grams)).reshape(len(group), -1)
        used, place = np.unique(
            np.stack([grams >> 42, grams >> 21 & 0x1FFFFF, grams & 0x1FFFFF]), return_inverse=True)
        place, first = place.reshape(3, -1), letter_vectors(used, size)
        second, third = np.roll(first, 1, axis=1), np.roll(first, 2, axis=1)
        sums = np.zeros((len(group), size), np.float32)
        for start in range(0, len(grams), GRAMS):
            a, b, c = place[:, start:start + GRAMS]
            sums += counts[:, start:start + GRAMS].astype(np.float32) @ (third[a] * second[b] * first[c]).astype(np.float32)
        np.add.at(out, [i for i, _ in group], sums)
    return out


def at_unit_length(vectors: np.ndarray) -> np.ndarray:
    """Rows divided by their length; rows of zeros stay."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


@dataclass
class Profiles:
    languages: list[str]
    shared: np.ndarray  # what all profiles have in common
    vectors: np.ndarray  # the rest of each, at unit length

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and cosine of each text."""
        found = at_unit_length(text_vectors(texts))
        if not self.languages or not len(found):
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        cosines = at_unit_length(found - self.shared) @ self.vectors.T
        best = cosines.argmax(1)
        known = found.any(axis=1)
        score = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], score.tolist()


def profiles_of(sums: dict[str, np.ndarray]) -> Profiles:
    """Profiles from the summed text vectors of each language."""
    languages = sorted(sums)
    vectors = at_unit_length(np.array([sums[x] for x in languages], float).reshape(-1, SIZE))
    shared = vectors.mean(0) if len(languages) > 1 else np.zeros(vectors.shape[1])
    return Profiles(languages, shared, at_unit_length(vectors - shared))


def _summed(batches: Iterator[pa.RecordBatch], vectors) -> Iterator[pa.RecordBatch]:
    """One row per language of a task; ``vectors`` turns a batch's second column into rows."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names, rows = np.array(batch.column(0).to_pylist(), object), vectors(batch.column(1))
        for name in set(names):
            sums[name] = sums.get(name, 0) + rows[names == name].sum(0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.string()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["lang", "sums"])


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Profiles of all languages in ``lang_col`` from all texts marked with one."""
    def from_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed(batches, lambda texts: np.rint(
            at_unit_length(text_vectors(texts.to_pylist())) * UNIT).astype(np.int64))

    def from_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed(batches, lambda sums: np.frombuffer(
            b"".join(sums.to_pylist()), np.int64).reshape(len(sums), -1))

    schema = "lang string, sums binary"
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna() \
        .mapInArrow(from_texts, schema)
    # Tasks' sums meet in up to 64 tasks per language first, then in one.
    rows = rows.repartition("lang", F.spark_partition_id() % 64).mapInArrow(from_sums, schema)
    rows = rows.repartition("lang").mapInArrow(from_sums, schema)
    return profiles_of({r.lang: np.frombuffer(r.sums, np.int64) for r in rows.collect()})


def predict_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``lang_pred`` and its cosine as ``score`` from 0 to 1."""
    sent = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = sent.value.predict(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                [id_col, "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).alias("__text")).mapInArrow(
        predict, f"`{id_col}` {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned on four fifths of those with a known one."""
    docs = table(spark, data_dir, "documents")
    found = predict_languages(docs, learn_profiles(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
