import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidings.llm.packing import SumOfSquares, pack, token_pieces


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_are_the_documents_ids_and_fill_sequences(make_docs, odd_texts, tokenizer_path):
    texts = odd_texts + ["don't STOP <|endoftext|> now\x85here", "Ünïcode Σας ΣΑΣ é x"] \
        + [f"number {i} " * (i % 90) for i in range(200)]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = pack(token_pieces(make_docs(texts), tokenizer_path, length=64, with_ids=True), 64).collect()
    by_doc, by_sequence = defaultdict(dict), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id][r.piece] = r
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        pieces = [by_doc[i][k] for k in range(len(by_doc[i]))]
        assert sum((r.ids for r in pieces), []) == want
        assert [r.start for r in pieces] == list(range(0, len(want), 64))
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in pieces)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= total / 64 + 8


def test_place_minimises_the_sum_of_squares():
    rng, bins, gaps = np.random.default_rng(1), SumOfSquares(20), {}
    square = lambda g: sum(n * n for n in np.bincount([x for x in g.values() if x], minlength=21))
    for size in rng.integers(1, 21, 400).tolist():
        options = [square(gaps | {k: g - size}) for k, g in gaps.items() if g >= size]
        sequence, offset = bins.place(size)
        assert offset == 20 - gaps.get(sequence, 20)
        assert (sequence in gaps) == bool(options)
        gaps[sequence] = gaps.get(sequence, 20) - size
        assert not options or square(gaps) == min(options)


def test_empty_table(make_docs, tokenizer_path):
    assert pack(token_pieces(make_docs([]), tokenizer_path)).count() == 0
