import re

import numpy as np
import pytest

from tidings.llm import near
from tidings.llm.common import stored
from tidings.llm.components import components
from tidings.llm.near import POSTINGS, drop_near_copies, near_groups, postings_of, shingles, signature, visits


def plain(texts, size, percent):
    def shingles(t):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:  # until nothing changes, at the latest
        old = list(root)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if root == old:
            return [len(s) for s in sets], root


@pytest.mark.parametrize("size, percent, block", [(3, 85, 2000), (5, 80, 2000), (3, 85, 10)])
def test_groups_match_all_pairs(make_docs, odd_texts, size, percent, block):
    rng = np.random.default_rng(percent)
    texts = odd_texts[:8] + ["Short One", "short one", "short  ONE two"]
    for n in (40, 150):
        base = [f"w{i}" for i in rng.integers(0, 5000, n)]
        for _ in range(45):
            copy = list(base)
            for i in rng.integers(0, n, rng.integers(0, 2 + n // 40)):
                copy[i] = f"new{rng.integers(99)}"
            texts.append(" ".join(copy))
    texts += [" ".join(f"w{i}" for i in rng.integers(0, 5000, 30)) for _ in range(30)]
    sizes, roots = plain(texts, size, percent)
    got = {r.doc_id: r for r in near_groups(make_docs(texts), size=size, percent=percent, block=block).collect()}
    assert [got[i].n_shingles for i in range(len(texts))] == sizes
    assert [got[i].component_id for i in range(len(texts))] == roots
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_texts_with_a_common_frame_meet_few_others(spark):
    """Made-up pages that share half of their words and are no copies: twice as many
    pages make about twice as many visits, not four times."""
    def visited(n):
        frame, rows = [f"f{i}" for i in range(60)], []
        for i in range(n):
            signs = signature(shingles(" ".join(frame + [f"own{i}x{k}" for k in range(60)]).encode(), 3))
            rows.append((i, 0, i % (n // 50), i, postings_of(signs).view(np.int64).tolist()))
        return visits(spark.createDataFrame(rows, "id long, cluster long, own long, root long, postings array<long>")).count()
    few, many = visited(1000), visited(2000)
    assert many < 3 * few and many < 2000 * 20


def framed_pages(n):
    """Made-up pages that share a long frame; page i + n / 2 is a near copy of page i."""
    half = [" ".join([f"f{k}" for k in range(60)] + [f"own{i}x{k}" for k in range(20)]) for i in range(n // 2)]
    return half + [text + " end" for text in half]


def test_copies_among_texts_with_a_common_frame(make_docs):
    texts = framed_pages(120)
    got = {r.doc_id: r.component_id for r in near_groups(make_docs(texts), size=3, percent=85, block=40).collect()}
    assert [got[i] for i in range(120)] == plain(texts, 3, 85)[1]


def test_texts_that_share_wide_postings_are_listed_once_for_each(spark, monkeypatch):
    """Not once for every two or three postings that they share."""
    listed = []

    def counted(spark, rows, name):
        listed.append(rows.count() if name == "shared-postings" else 0)
        return rows

    monkeypatch.setattr(near, "stored", counted)
    rows = [(i, 0, i % 3, i, postings_of(signature(shingles(text.encode(), 3))).view(np.int64).tolist())
            for i, text in enumerate(framed_pages(600))]
    visits(spark.createDataFrame(rows, "id long, cluster long, own long, root long, postings array<long>")).count()
    assert 0 < sum(listed) <= POSTINGS * len(rows)


def test_filter_and_odd_rows(make_docs):
    text = " ".join(f"w{i}" for i in range(100))
    docs = make_docs([(4, text), (2, text + " end"), (9, None), (None, text), (7, "x"), (7, "x")])
    assert sorted((r.doc_id for r in drop_near_copies(docs).collect()), key=str) == [2, 7, 7, 9, None]
    assert near_groups(make_docs([])).count() == 0


def test_texts_that_share_an_id_are_judged_alone(make_docs):
    text, other = (" ".join(f"{k}{i}" for i in range(100)) for k in "wv")
    docs = make_docs([(4, text), (2, text + " end"), (4, other), (4, "x"), (3, other + " end")])
    got = sorted((r.doc_id, r.text) for r in drop_near_copies(docs).collect())
    assert got == [(2, text + " end"), (3, other + " end"), (4, "x")]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    got = {r.node: r.root for r in components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


@pytest.mark.parametrize("at_once", [1_000_000, 40])
def test_components_of_small_and_large_graphs(spark, monkeypatch, at_once):
    """Random edges between 400 nodes; with few at once, several tasks have to agree."""
    pairs = np.random.default_rng(5).integers(0, 400, (260, 2)).tolist()
    root = list(range(400))
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    written = []
    monkeypatch.setattr("tidings.llm.components.stored", lambda *x: written.append(x[2]) or stored(*x))
    got = components(spark.createDataFrame(pairs, "a long, b long").repartition(5), at_once).collect()
    assert sorted((r.node, r.root) for r in got) == sorted({(x, root[x]) for a, b in pairs if a != b for x in (a, b)})
    # A small graph takes no rounds of joins, however long its paths are.
    assert at_once < len(pairs) or len(written) == 2
