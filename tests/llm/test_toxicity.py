import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm.toxicity import buckets_of, fit, fit_on, score_texts, toxicity


@pytest.mark.parametrize("noise_words", [300, 5000])
def test_learns_pairs_that_single_weights_miss(noise_words):
    rng = np.random.default_rng(0)
    texts, labels = [], []
    for _ in range(3000):
        a, b = rng.integers(0, 2, 2)
        noise = b" ".join(b"w%d" % i for i in rng.integers(0, noise_words, 10))
        texts.append(noise + b" insult" * a + b" Group!" * b)
        labels.append(a == b)  # neither word alone says anything
    features = [buckets_of(t) for t in texts]
    machine = fit(features[:2000], np.array(labels[:2000]))
    right = [(machine.score(f) >= 0.5) == y for f, y in zip(features[2000:], labels[2000:])]
    assert np.mean(right) > 0.97


def test_score_is_the_plain_sum_over_terms_and_pairs():
    texts = [buckets_of(b"a b c"), buckets_of(b"a b d"), buckets_of(b"c d e f")] * 3
    machine = fit(texts, np.array([1, 0, 1] * 3))
    for text in [*texts[:3], buckets_of(b"a f never-seen")]:
        rows = [r for r in machine.slot[text] if r >= 0]
        z = machine.bias + sum(machine.weights[r] for r in rows) + sum(
            machine.vectors[r] @ machine.vectors[q] for i, r in enumerate(rows) for q in rows[:i])
        assert machine.score(text) == pytest.approx(1 / (1 + np.exp(-z)), abs=1e-5)


def test_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    got = toxicity(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null"), "doc_id").toPandas()
    toxic, clean = got[got.toxic == 1], got[got.toxic == 0]
    assert len(toxic) > 50 and (toxic.predicted == 1).mean() > 0.85 and (clean.predicted == 0).mean() > 0.97


def test_odd_rows_and_no_labels(spark, make_docs, odd_texts):
    docs = make_docs(odd_texts)
    labels = spark.createDataFrame([(0, 1), (1, None), (3, 0), (99, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        got = score_texts(docs, fit_on(docs, some)).collect()
        assert len(got) == len(odd_texts) and all(0 <= r.score <= 1 for r in got)
    assert score_texts(make_docs([]), fit_on(docs, labels)).count() == 0
    assert docs.where(F.col("doc_id") < 0).count() == 0
