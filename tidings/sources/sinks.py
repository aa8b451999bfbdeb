"""Writers: match logs, exports and a pass-through tap.

Batch writes go to a folder (parquet by default, optionally partitioned);
streaming writes use a checkpoint so a restarted query neither loses nor
repeats output in a file sink. Message-log sinks take ``(key, value)`` binary
columns (see ``tidings.sources.wire``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tidings.sources.records import Records


def write_table(df: DataFrame, path: str, mode: str = "append", fmt: str = "parquet",
                partition_by: list[str] | None = None, options: dict | None = None) -> None:
    w = df.write.mode(mode).format(fmt)
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save(path)


def write_matches(df: DataFrame, sink: str, checkpoint: str | None = None,
                  fmt: str = "parquet", options: dict | None = None,
                  trigger: dict | None = None):
    """Append matches to ``sink``.

    A streaming DataFrame starts an append-mode query with ``checkpoint``
    (required) and the given trigger, by default ``availableNow``; the query
    handle is returned. A batch DataFrame is appended directly.
    """
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming sink needs a checkpoint folder")
        w = (df.writeStream.outputMode("append").format(fmt)
             .option("checkpointLocation", checkpoint))
        if fmt != "kafka":
            w = w.option("path", sink)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w = w.trigger(**(trigger or {"availableNow": True}))
        return w.start()
    if fmt == "kafka":
        w = df.write.format("kafka")
        for k, v in (options or {}).items():
            w = w.option(k, v)
        w.save()
        return None
    write_table(df, sink, "append", fmt, options=options)
    return None


def changelog_lines(changelog: DataFrame) -> DataFrame:
    """``key<TAB>value`` lines as a console consumer prints them, nulls as ``null``."""
    return changelog.select(
        "seq",
        F.concat(F.coalesce(F.col("key"), F.lit("null")), F.lit("\t"),
                 F.coalesce(F.col("value"), F.lit("null"))).alias("line"))


def json_lines(df: DataFrame, *cols: Column) -> DataFrame:
    """One JSON object per row; JSON escaping keeps raw newlines out of a line."""
    return df.select(F.to_json(F.struct(*cols)).alias("line"))


def export_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write a single string column as text files, one line per row."""
    lines.select(column).write.mode("overwrite").text(path)


def export_json_lines(df: DataFrame, path: str) -> None:
    export_text(df, path, "line")


def tap(df: DataFrame, name: str, observation: Observation | None = None):
    """Count the rows passing through ``df`` without changing them.

    Batch: returns ``(df, observation)``; ``observation.get`` holds
    ``{"records": n}`` once an action has run. Streaming: the count appears per
    micro-batch in the query progress under ``observedMetrics[name]``; ``TapCounts`` stores it.
    """
    metric = F.count(F.lit(1)).alias("records")
    if df.isStreaming:
        return df.observe(name, metric), None
    obs = observation or Observation(name)
    return df.observe(obs, metric), obs


class TapCounts(StreamingQueryListener):
    """Stores the counts of a tapped stream per micro-batch, as records in ``folder``.

    Add it to the session with ``spark.streams.addListener`` before the query starts. A
    repeated micro-batch replaces its own count.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self.name, self.records = name, Records(spark, folder)

    def onQueryProgress(self, event) -> None:
        found = event.progress.observedMetrics.get(self.name)
        if found is not None:
            self.records.put(str(event.progress.batchId), {"records": found["records"]})

    def onQueryStarted(self, event) -> None: ...

    def onQueryIdle(self, event) -> None: ...

    def onQueryTerminated(self, event) -> None: ...

    def counts(self) -> dict[int, int]:
        """Rows by micro-batch."""
        stored = {int(n): self.records.get(n) for n in self.records.names()}
        return {n: r["records"] for n, r in stored.items() if r}


def export_log(df: DataFrame, path: str, fmt: str = "json") -> None:
    """Dump a whole log for inspection, as a console consumer reading from the
    beginning would print it: ``fmt="json"`` writes one JSON object per row,
    ``fmt="text"`` writes ``key<TAB>value`` lines of a changelog (nulls as
    ``null``)."""
    if fmt == "json":
        export_text(json_lines(df, *[F.col(c) for c in df.columns]), path)
    elif fmt == "text":
        export_text(changelog_lines(df), path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
