"""Bulk uploads of delimited text into changelog records.

An upload file holds one ``key<TAB>value`` pair per line. Files arrive as
``(path, line_no, line)`` rows (see ``lines_of_files`` for raw text files). A
line becomes a record when it has a separator; the key is the text before the
first separator and the value everything after it, further separators and
spaces kept. One byte-order mark at the start and one carriage return at the
end are dropped first. Lines without a separator (blank ones too) are
quarantined with reason ``no_separator``.

Each record gets a ``seq`` that is unique and increases with
``(path, line_no)``: the path's rank among all upload paths times 2**32 plus
the line number, plus a caller-chosen base so the records can follow an
existing changelog. Paths are ranked with a distributed sort; no step gathers
all lines, or all paths, in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.operators.joins import fits_broadcast

LINE_SHIFT = 1 << 32


def clean_line(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing CR."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\r\\z", "")


def lines_of_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files as ``(path, line_no, line)``, line numbers 1-based.

    Files are read by line in splits, so many tasks share a large one. A line's number is
    its place in its split plus the lines of the file's earlier splits.
    """
    split = F.struct(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    # Within a split the ids go up by one from line to line.
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), split.alias("split"), F.monotonically_increasing_id().alias("id"))
    splits = lines.groupBy("split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("split.path").orderBy("split.start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(F.col("split").alias("of"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first"))
                           .alias("shift"))
    return lines.join(F.broadcast(splits) if fits_broadcast(splits) else splits, F.col("split") == F.col("of")).select(
        F.col("split.path").alias("path"), (F.col("id") + F.col("shift") + 1).alias("line_no"), "line")


def dense_path_rank(paths: DataFrame, col: str = "path") -> DataFrame:
    """0-based dense rank of distinct values of ``col`` in ascending order.

    A range-partitioned sort, a rank within each sorted partition, and a
    prefix sum of the per-partition counts (one row per partition, gathered
    to the driver: bounded by the partition count, not the data). The locally
    ranked table is checkpointed to the shared checkpoint folder, so the
    partition numbers the prefix sum refers to cannot change if a later stage
    is recomputed elsewhere.
    """
    ordered = paths.select(col).distinct().orderBy(col)
    ordered = ordered.withColumn("_part", F.spark_partition_id())
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(col)) - 1).checkpoint()
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    base, offset = {}, 0
    for r in sorted(sizes, key=lambda r: r["_part"]):
        base[r["_part"]] = offset
        offset += r["_n"]
    mapping = F.create_map(*[x for p, b in base.items() for x in (F.lit(p), F.lit(b))]) \
        if base else F.create_map()
    return local.select(col, (F.element_at(mapping, F.col("_part")) + F.col("_local"))
                        .cast("long").alias("path_rank"))


def parse_upload_lines(lines: DataFrame, seq_base: int = 0,
                       load_time: Column | None = None,
                       sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """Turn upload lines into changelog records and quarantined lines.

    Returns ``(records, rejects)``: records ``(path, line_no, key, value, seq,
    ts)``, rejects ``(path, line_no, line, reason)``. ``sep`` is the one-character
    key/value separator (a TAB unless the files were written with another).
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    ts = load_time if load_time is not None else F.current_timestamp()
    cleaned = lines.withColumn("_clean", clean_line(F.col("line")))
    has_sep = F.instr(F.col("_clean"), sep) > 0
    rejects = cleaned.where(~has_sep).select(
        "path", "line_no", "line", F.lit("no_separator").alias("reason"))
    good = cleaned.where(has_sep).withColumn("_sep", F.lit(sep))
    ranks = dense_path_rank(good)
    records = good.join(ranks, "path").select(
        "path", "line_no",
        F.substring_index(F.col("_clean"), sep, 1).alias("key"),
        F.expr("substring(_clean, instr(_clean, _sep) + 1)").alias("value"),
        (F.lit(seq_base) + F.col("path_rank") * F.lit(LINE_SHIFT) + F.col("line_no"))
        .cast("long").alias("seq"),
        ts.alias("ts"))
    return records, rejects


def load_key_values(lines: DataFrame, prefix: str, seq_base: int = 0,
                    load_time: Column | None = None,
                    sep: str = "\t") -> tuple[DataFrame, DataFrame]:
    """Records and rejects of the upload files whose path starts with ``prefix``."""
    chosen = lines.where(F.col("path").startswith(prefix))
    return parse_upload_lines(chosen, seq_base, load_time, sep)


def load_key_value_files(spark: SparkSession, path: str, sep: str = "\t", seq_base: int = 0,
                         load_time: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Bulk-load raw text files of ``key<sep>value`` lines into changelog records.

    Returns ``(records, rejects)`` as ``parse_upload_lines`` does; ``path`` may
    be a folder or a glob of files.
    """
    return parse_upload_lines(lines_of_files(spark, path), seq_base, load_time, sep)
