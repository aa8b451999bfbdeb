"""Secrets in texts, judged by who else has them.

Patterns find candidates in every text. The SHA-256 of each candidate's value is
counted over the whole corpus by distinct repositories and owners: a value that many
owners have in many repositories is an example copied from a manual. Any other that
doesn't look like a placeholder is probably a live credential, also when a few others
quote or mirror it.

Everything runs in built-in functions. Counts are combined before the shuffle, so a
value found in a third of all documents is no heavier than others, and only texts
with a candidate are kept for the later steps. Null texts count as empty; a missing
repository or owner counts as one of its own name. Rows that repeat an id are
searched one by one. Positions are code points, ends exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.common import stored, table

#: Always reported: kind, pattern, the group with the value, its least length.
BASE = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Reported only where ownership says that it is live: long words of letters and digits.
OWNED = ("owned", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{20,}", 0, 20)
KINDS = (*BASE, OWNED)
PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your[_-]|(.)\1{5}"
REDACTED = "[secret]"
#: Owners and repositories that must have a value before it counts as a copied example.
MANY = 5


def _matches(order: int, pattern: str, group: int, least: int) -> Column:
    """The matches of one kind in column ``text``, each with the length of the text
    between it and the match before."""
    rx = F.lit(pattern)
    whole, value = (F.regexp_extract_all("text", rx, F.lit(g)) for g in (0, group))
    between = F.split("text", pattern, -1)
    return F.when(F.col("text").rlike(pattern), F.transform(whole, lambda m, i: F.struct(
        F.lit(order).alias("kind"), i.alias("i"), F.length(m).alias("length"),
        F.length(F.get(between, i)).alias("gap"), F.get(value, i).alias("value"),
        (F.length(F.get(value, i)) >= least).alias("valid")))).otherwise(F.array())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
                 owner_col: str = "source", many: int = MANY) -> DataFrame:
    """Per row of ``docs``: its id, ``text_key`` (hash of the text) and ``spans``, an
    array of (start, kind, end, repos, owners, live) in order."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    hit = F.lit(False)
    for _, pattern, _, _ in KINDS:
        hit = hit | F.col("text").rlike(pattern)
    rows = stored(docs.sparkSession, docs.select(
        F.col(id_col).alias("id"), F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"), text.alias("text"))
        .withColumn("text_key", F.xxhash64("text")).withColumn("hit", hit)
        .withColumn("row", F.when(F.col("hit"), F.monotonically_increasing_id()))
        .withColumn("text", F.when(F.col("hit"), F.col("text"))), "secrets")

    in_order = Window.partitionBy("row", "kind").orderBy("i")
    found = rows.where("hit").select("row", "repo", "owner", F.explode(F.concat(
        *(_matches(k, *x[1:]) for k, x in enumerate(KINDS)))).alias("m")).select("row", "repo", "owner", "m.*") \
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(in_order)) \
        .withColumn("start", F.col("end") - F.col("length")).where("valid") \
        .withColumn("digest", F.sha2("value", 256))

    # A long word that touches one of the other finds is that find.
    base = F.col("kind") < len(BASE)
    row = Window.partitionBy("row")
    before = F.max(F.when(base, F.col("end"))).over(row.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(base, F.col("start"))).over(row.orderBy("start").rangeBetween(0, Window.unboundedFollowing))
    found = found.withColumn("apart", (F.coalesce(before, F.lit(0)) <= F.col("start"))
                             & (F.coalesce(after, F.col("end")) >= F.col("end")))
    found = stored(docs.sparkSession, found.where(base | F.col("apart")).select(
        "row", "kind", "start", "end", "digest", "repo", "owner",
        (~F.col("value").rlike(PLACEHOLDER)).alias("plausible")), "secret-candidates")

    unnamed = F.lit("")
    owners = found.groupBy("digest").agg(F.count_distinct(F.coalesce("repo", unnamed)).alias("repos"),
                                         F.count_distinct(F.coalesce("owner", unnamed)).alias("owners"))
    judged = found.join(owners, "digest").withColumn("live", F.col("plausible") & (F.least("owners", "repos") < many))
    spans = judged.where(base | F.col("live")).groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", "kind", "end", "repos", "owners", "live"))).alias("spans"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.where("hit").join(spans, "row", "left").select(
        "id", "text_key", F.coalesce("spans", none).alias("spans")).unionByName(
        rows.where("not hit").select("id", "text_key", none.alias("spans"))).withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "source",
                   owner_col: str = "source", many: int = MANY, mark: str = REDACTED) -> DataFrame:
    """``docs`` with ``mark`` in place of every credential that looks live."""
    live = find_secrets(docs, id_col, text_col, repo_col, owner_col, many).select(
        F.col(id_col).alias("__id"), F.col("text_key").alias("__key"),
        F.filter("spans", lambda s: s.live).alias("__spans")).where(F.size("__spans") > 0).distinct()
    text, spans = F.coalesce(F.col(text_col), F.lit("")), F.col("__spans")
    # Spans come by start; one that begins inside an earlier one only adds what sticks out.
    reach = lambda i: F.coalesce(F.array_max(F.transform(F.slice(spans, 1, i), lambda s: s.end)), F.lit(0))
    part = lambda s, i: F.when(s.start >= reach(i), F.concat(
        F.substring(text, (reach(i) + 1).cast("int"), (s.start - reach(i)).cast("int")), F.lit(mark))).otherwise("")
    rest = F.substring(text, (reach(F.size(spans)) + 1).cast("int"), F.length(text))
    clean = F.concat(F.array_join(F.transform(spans, part), ""), rest)
    joined = docs.join(live, docs[id_col].eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__key")), "left")
    return joined.withColumn(text_col, F.when(spans.isNull(), F.col(text_col)).otherwise(clean)).select(docs.columns)


def secrets_by_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document; a source's documents of one language form a repository."""
    docs = table(spark, data_dir, "documents").withColumn("repo", F.concat_ws("/", "source", "lang"))
    found = find_secrets(docs, repo_col="repo")
    count = lambda k: F.size(F.filter("spans", lambda s: s.kind == k)).cast("long")
    names = F.array(*(F.lit(x[0]) for x in KINDS))
    text = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{x[0]}") for k, x in enumerate(BASE)),
        F.sha2(text(F.filter("spans", lambda s: s.kind < len(BASE))), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s.live)).cast("long").alias("n_live"))
