import hashlib
import math

import numpy as np
import pytest

from tidings.llm.vector_codes import (NearestEntry, decode_vector, encode_vectors, learn_codebooks, prepared,
                                      vector_codes)


def plain_codes(rows, parts=8, entries=16, rounds=6, scale=4096):
    """The same compression, one vector and one entry at a time."""
    kept = sorted((i, [math.floor(scale * x) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        chosen = [[nearest(p, c[p])[1] for c in cut] for p in range(parts)]
        for p in range(parts):
            for k in range(len(books[p])):
                mine = [c[p] for c, j in zip(cut, chosen[p]) if j == k]
                if mine:
                    books[p][k] = [sum(x) // len(mine) for x in zip(*mine)]
    final = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    errors = {}
    for (_, _, label), f in zip(kept, final):
        errors[label] = errors.get(label, 0) + sum(d for d, _ in f)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {(i, "".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f), errors[label], digest)
            for (i, _, label), f in zip(kept, final)}


def write(spark, rows, folder):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3) \
        .write.parquet(f"{folder}/embeddings.parquet")


def test_equals_plain_compression(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 16)], None if i % 9 == 0 else i % 4)
            for i in range(300)]
    rows[3] = (3, None, 1)
    rows[7] = (7, [None] + [0.5] * 15, 1)
    rows[8] = (8, [float("nan")] * 16, 2)
    rows[9] = (9, [float("inf")] * 16, 2)
    rows += [(400 + i, rows[20][1], 1) for i in range(150)]  # one very frequent vector
    write(spark, rows, tmp_path)
    got = vector_codes(spark, str(tmp_path))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {tuple(r) for r in got.collect()} == plain_codes(rows)


@pytest.mark.parametrize("rows", [[], [(5, None, 1)], [(2, [0.1] * 8, None), (1, [0.1] * 8, 1), (1, [0.1] * 8, 1)]])
def test_few_or_no_rows(spark, tmp_path, rows):
    write(spark, rows, tmp_path)
    got = vector_codes(spark, str(tmp_path)).collect()
    assert len(got) == sum(v is not None for _, v, _ in rows) and all(r.error == 0 for r in got)


def test_lengths_that_differ_and_clashing_columns(spark):
    rows = spark.createDataFrame([(1, [0.5, 0.25], "x", "y"), (2, [0.5], "x", "y"), (3, [], "x", "y")],
                                 "id long, code array<double>, label string, vector string")
    vectors = prepared(rows, "id", "code")
    books = learn_codebooks(vectors, parts=2)
    got = {r.id: decode_vector(r.code, books).tolist() for r in encode_vectors(vectors, books).collect()}
    assert got == {1: [0.5, 0.25], 2: [0.5, 0.0], 3: [0.0, 0.0]}


@pytest.mark.parametrize("boxes", [1, 16, 1 << 12])
def test_boxes_never_hide_the_nearest_entry(boxes):
    rng = np.random.default_rng(5)
    entries, points = rng.integers(-900, 900, (16, 3)), rng.integers(-1200, 1200, (5000, 3))
    search = NearestEntry(entries, boxes)
    for some in (points[:2000], points[2000:], points):
        code, distance = search(some)
        every = ((some[:, None] - entries) ** 2).sum(2)
        assert (code == every.argmin(1)).all() and (distance == every.min(1)).all()
    assert search.candidates(points).mean() < 0.5
