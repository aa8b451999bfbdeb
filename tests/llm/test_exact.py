import hashlib
import re

import pytest

from tidings.llm.exact import drop_copies, equal_texts


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("table_bytes", [1, 1 << 20])
def test_groups_match_plain_grouping(make_docs, odd_texts, table_bytes):
    texts = odd_texts + [f"copy {i % 7}" for i in range(300)]
    got = equal_texts(make_docs(texts), table_bytes=table_bytes).collect()
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(normal(t), []).append(i)
    assert len(got) == len(texts)
    for r in got:
        group = groups[normal(texts[r.doc_id])]
        assert (r.keep_id, r.group_size, r.kept) == (group[0], len(group), r.doc_id == group[0])
        assert r.text_sha256 == hashlib.sha256(normal(texts[r.doc_id]).encode()).hexdigest()


def test_one_document_of_each_text_stays(make_docs, odd_texts):
    docs = make_docs([(5, "a"), (5, "a"), (3, "a"), (None, "b"), (None, None), (7, "c"), (7, "c"), (7, "d"), (None, "b")])
    got = drop_copies(docs)
    assert got.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == [
        (3, "a"), (7, "c"), (7, "d"), (None, "b"), (None, None)]
    assert drop_copies(make_docs([])).count() == 0
