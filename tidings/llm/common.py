"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import new_work_dir

#: Words are separated by runs of these characters: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder under the shared one and read back, so
    that later steps neither compute them again nor depend on one executor."""
    path = new_work_dir(spark, name)
    rows.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def text_bytes(text_col: str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


class Remembered(dict):
    """Values by word: computes what is missing and keeps the ``limit`` to
    ``2 * limit`` words last asked for; long words are computed each time."""

    def __init__(self, compute: Callable[[bytes], bytes], limit: int = 400_000, longest: int = 64):
        super().__init__()
        self.compute, self.limit, self.longest, self.older = compute, limit, longest, {}

    def __missing__(self, word: bytes) -> bytes:
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        self.add(word, value)
        return value

    def add(self, word: bytes, value: bytes) -> None:
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = value
