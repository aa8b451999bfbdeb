import re
from collections import Counter

from tidings.llm.quality import BASE_RULES, PROSE_RULES, Measures, keep_good, measure_quality


def plain(text):
    """Straightforward computation of the five measures."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))


PROSE = " ".join(f"word{i} and{i * 7}" for i in range(60))


def test_measures_and_base_rules_match_plain_computation(make_docs, odd_texts):
    texts = odd_texts + ["a b c a b c d", "x\ny\nx\n\n\nx ", "a a a a", PROSE, PROSE + " # | <b>", "one two three " * 40]
    got = {r.doc_id: r for r in measure_quality(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text)
        assert tuple(got[i])[1:6] == want
        assert got[i].base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (got[i].kept and got[i].base_failed)
    assert got[texts.index(PROSE)].kept


def test_filter_keeps_columns_and_exactly_the_unrejected(make_docs, odd_texts):
    texts = odd_texts + [PROSE, PROSE.replace(" ", " | "), (PROSE[:100] + "\n") * 9]
    docs = make_docs(texts)
    kept = keep_good(docs)
    assert kept.schema == docs.schema
    want = [i for i, t in enumerate(texts)
            if not any(r.rejects(Measures((t or "").encode())) for r in BASE_RULES + PROSE_RULES)]
    assert sorted(r.doc_id for r in kept.collect()) == want == [texts.index(PROSE)]


def test_empty_table(make_docs):
    assert measure_quality(make_docs([])).count() == keep_good(make_docs([])).count() == 0
