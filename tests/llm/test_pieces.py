import os
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidings.llm.pieces import MARKER, DoubleArray, Pieces, decode_ids, encode_texts, load_pieces


def small_pieces(seed):
    """A random vocabulary over few letters, without pieces for "d" and "ü"."""
    rng = np.random.default_rng(seed)
    words = {"a", "b", "c", "é", "▁", "▁▁"} | {
        "▁" * int(rng.integers(0, 2)) + "".join(rng.choice(list("abcé"), rng.integers(1, 5))) for _ in range(40)}
    return Pieces({w.encode(): (i + 256, -float(rng.uniform(1, 9))) for i, w in enumerate(sorted(words))}, list(range(256)))


@pytest.mark.parametrize("seed", range(5))
def test_best_cut_matches_all_cuts(seed):
    pieces, rng = small_pieces(seed), np.random.default_rng(seed)
    by_text = {p.replace(b" ", MARKER).decode(): pieces.score[i] for i, p in pieces.bytes_of.items() if i >= 256}

    for _ in range(60):
        text = "".join(rng.choice(list("abcédü "), rng.integers(1, 12)))
        marked = ("▁" + text.replace(" ", "▁"))

        @cache
        def best(i):
            if i == len(marked):
                return 0.0
            options = [by_text[marked[i:j]] + best(j) for j in range(i + 1, len(marked) + 1) if marked[i:j] in by_text]
            if marked[i] not in by_text:
                options.append(pieces.unknown + best(i + 1))
            return max(options)

        ids = pieces.encode(text.encode()).tolist()
        assert pieces.decode(np.array(ids)) == text.encode()
        assert pieces.log_score(ids) == pytest.approx(best(0))


def test_trie_finds_exactly_the_keys():
    keys = {bytes([a, b] * c): a * 100 + b * 10 + c for a in range(0, 256, 51) for b in range(3) for c in range(1, 4)}
    trie = DoubleArray(keys)
    for key in keys:
        assert dict(trie.prefixes(b"x" + key + b"y", 1)) == {1 + n: keys[key[:n]] for n in range(1, len(key) + 1) if key[:n] in keys}


def test_round_trip_of_odd_texts(make_docs, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = odd_texts + ["a▁b ▁", "  two  spaces ", "tab\tnew\nline", "\x00<s></s><0x41>", "𐍈" * 300, "x" * 100_000]
    encoded = encode_texts(make_docs(texts), path)
    assert all(r.exact and r.n_pieces == len(r.ids) for r in encoded.collect())
    assert {r.doc_id: r.text for r in decode_ids(encoded, path).collect()} == {i: t or "" for i, t in enumerate(texts)}
    again = decode_ids(encoded.withColumn("text", F.lit("old")), path)
    assert again.columns.count("text") == 1 and again.where("text = 'old'").count() == 0
    assert encode_texts(make_docs([]), path).count() == 0


def test_common_words_are_single_pieces():
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    assert len(pieces.encode(b"the people of this world")) == 5
