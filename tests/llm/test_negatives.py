import math

import numpy as np
import pytest

from tidings.llm import negatives
from tidings.llm.negatives import hard_negatives, mine_negatives, prepared, tiled


def plain_negatives(rows):
    """The same search by comparing each anchor with every row."""
    kept = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for a, mine, va in kept:
        if a % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, label, v in kept if i != a)
        for ps, p, _ in [s for s in scored if s[2] == mine][:5]:
            fit = [(i, s) for s, i, label in scored if label != mine and 50 * -ps <= 100 * -s <= 95 * -ps][:3]
            out |= {(a, p, rank, i, -ps, -s) for rank, (i, s) in enumerate(fit, 1)}
    return out


@pytest.mark.parametrize("sizes", [(8192, 256, 32768), (8192, 8, 32768), (60, 4, 3)])
def test_equals_comparison_with_every_row(spark, tmp_path, monkeypatch, sizes):
    monkeypatch.setattr(negatives.packed_tree, "__defaults__", sizes[:2])
    monkeypatch.setattr(negatives.packed_anchors, "__defaults__", sizes[2:])
    rng = np.random.default_rng(6)
    centres = rng.normal(0, 0.4, (6, 6))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 6] + rng.normal(0, 0.2, 6)], int(rng.integers(0, 10)))
            for i in range(700)]
    rows[50] = (50, None, 3)
    rows[100] = (100, rows[100][1], None)
    rows[150] = (150, [float("nan")] * 6, 3)
    rows[151] = (151, [None] * 6, 3)
    rows += [(1000 + i, rows[20][1], i % 2) for i in range(350)]  # one vector in a third of the rows
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3) \
        .write.parquet(f"{tmp_path}/embeddings.parquet")
    got = hard_negatives(spark, str(tmp_path))
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) > 50 and set(found) == plain_negatives(rows)


def test_leaves_hold_every_row_once():
    rng = np.random.default_rng(7)
    for n, labels in ((0, 1), (1, 1), (1000, 1), (1000, 10), (1000, 900)):
        leaves = tiled(rng.integers(-9, 9, (n, 5)), rng.integers(0, labels, n), leaf=16)
        assert sorted(i for leaf in leaves for i in leaf) == list(range(n))
        assert all(len(leaf) <= 16 for leaf in leaves) and len(leaves) <= max(4 * n / 16, 1)


def test_few_repeated_and_missing_rows(spark):
    rows = spark.createDataFrame(
        [(50, [1.0, 1.0], 1, "a"), (50, [1.0, 1.0], 1, "a"), (2, [1.0], 1, "b"), (3, [0.8], 2, "c"), (None, [1.0], 1, "d")],
        "id long, other array<double>, score int, label string")
    points = prepared(rows, "id", "other", "score")
    got = mine_negatives(points, points.where("id = 50")).collect()
    assert [tuple(r) for r in got] == [(50, 2, 1, 3, 256 * 256, 256 * 204)]
    none = points.where("id < 0")
    assert mine_negatives(none, none).count() == 0 and mine_negatives(points, none).count() == 0
