"""Quality rules as a short-circuit cascade.

Every rule rejects a document by one measure of its text. On a small sample each
rule's cost (seconds per document) and selectivity (share it rejects) are
measured; documents then meet the rules in order of rejection per cost and leave
at the first one that rejects them. The order changes only the work: a document
is kept when no rule rejects it, whatever the order.

Null texts count as empty and fail the length rule. Repeated rows are judged one
by one. An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tidings.llm.common import table, text_bytes

SYMBOLS = b"#*$%&|<>"


class Measures:
    """Measures of one text (UTF-8 bytes), each computed when first asked for."""

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Code points inside words."""
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(c) for c in SYMBOLS)

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [x for x in self.text.split(b"\n") if x.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside 3-word windows that the text holds more than once."""
        w = self.words
        windows = list(zip(w, w[1:], w[2:]))
        if len(set(windows)) == len(windows):
            return 0
        first: dict[tuple, int] = {}
        covered = bytearray(len(w))
        for i, window in enumerate(windows):
            j = first.setdefault(window, i)
            if j != i:
                covered[i:i + 3] = covered[j:j + 3] = b"\1\1\1"
        return sum(covered)


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Measures], bool]


#: The rules that a document must pass whatever else is asked.
BASE_RULES = (
    Rule("too_short", lambda m: m.n_words < 50),
    Rule("repeated_windows", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
#: Further signs of menus, tables and markup debris instead of prose.
PROSE_RULES = (
    Rule("symbols", lambda m: 10 * m.n_symbols > m.n_words),
    Rule("repeated_lines", lambda m: m.n_dup_lines > 2 and 10 * m.n_dup_lines > 3 * len(m.lines)),
    Rule("word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
)


def by_rejection_per_cost(docs: DataFrame, rules: Iterable[Rule], text_col: str = "text",
                          sample_rows: int = 500) -> tuple[Rule, ...]:
    """``rules`` ordered by (share rejected) / (seconds per document), measured on the
    first ``sample_rows`` documents."""
    rules = tuple(rules)
    # Only as many splits are read as hold the sample.
    texts = [bytes(r[0]) for r in docs.select(text_bytes(text_col)).take(sample_rows)]
    gain = []
    for rule in rules:
        began = time.perf_counter()
        rejected = sum(rule.rejects(Measures(t)) for t in texts)
        gain.append(rejected / max(time.perf_counter() - began, 1e-9))
    return tuple(rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain[i]))


def keep_good(docs: DataFrame, rules: Iterable[Rule] = BASE_RULES + PROSE_RULES,
              text_col: str = "text", sample_rows: int = 500) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    ordered = by_rejection_per_cost(docs, rules, text_col, sample_rows)
    at = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.binary()).to_pylist()
            good = [not any(r.rejects(m) for r in ordered) for m in (Measures(t or b"") for t in texts)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def measure_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    rules: Iterable[Rule] = PROSE_RULES, sample_rows: int = 500) -> DataFrame:
    """Per document: its measures, whether a base rule fails, and whether it is
    kept, which also takes that no further rule of the cascade rejects it."""
    ordered = by_rejection_per_cost(docs, rules, text_col, sample_rows)
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                m = Measures(text)
                failed = any(r.rejects(m) for r in BASE_RULES)
                rows.append((*(getattr(m, n) for n in names), failed,
                             not failed and not any(r.rejects(m) for r in ordered)))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:5]),
                 *(pa.array(c, pa.bool_()) for c in columns[5:])],
                [id_col, *names, "base_failed", "kept"])

    source = docs.select(id_col, text_bytes(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return source.mapInArrow(judge, f"`{id_col}` {kind}, " + ", ".join(f"{n} long" for n in names)
                             + ", base_failed boolean, kept boolean")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return measure_quality(table(spark, data_dir, "documents"))
