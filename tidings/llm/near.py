"""Near-duplicate groups by MinHash signatures.

A text is the set of its shingles (runs of ``size`` words, A-Z lower-cased); texts are
linked when their sets have a Jaccard similarity of at least ``percent`` / 100, and
linked texts form groups.

1. Texts with equal sets become one representative.
2. Representatives are posted under the (coordinate, value) pairs of their signatures,
   ``ROWS`` pairs to a posting. All that share a posting are joined to its smallest
   member, which gives clusters without listing pairs. Two linked texts miss each other
   with a chance of (1 - similarity ** ROWS) ** POSTINGS, 2e-8 at 0.85.
3. Inside a cluster, collisions of coordinates are counted against the texts that are
   not linked yet (the others are skipped). A pair above the match threshold must agree
   in one of the first coordinates, so those are merged first and the rest only for
   pairs that do. Pairs above the threshold are confirmed on their full sets.

A cluster of more than ``BLOCK`` texts is dealt out in blocks, which are linked inside
and to one common text. Texts of different groups that share a posting have then still
to meet: those outside the posting's largest group visit the blocks of the others. Where
that would be more than ``NARROW`` texts, as for pages with a common frame, the texts of
the posting are compared among themselves instead. Only where more than ``BLOCK`` are
outside the largest group do they have to share further postings to meet, up to ``DEPTH``
in all. At a similarity of 0.85 a link has fewer postings than that with a chance of 7e-6,
at 0.8 of 5e-4.

Null or blank texts have no shingles and are linked with nothing. Rows that repeat an id
share its group; rows without an id are left out of linking.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import stored, table, text_bytes
from tidings.llm.components import components
from tidings.llm.hashing import MULTIPLIER, mixed, substring_hashes

POSTINGS, ROWS = 24, 4
COORDINATES = POSTINGS * ROWS
#: Texts of a cluster that are compared in one task.
BLOCK = 2000
#: Texts outside a posting's largest group that may visit all the posting's blocks.
NARROW = 16
#: Postings that texts have to share in order to meet, where single ones are too wide.
DEPTH = 3
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_random = np.random.default_rng(7)
FLIPS = _random.integers(0, 1 << 63, COORDINATES, np.uint64)
FACTORS = _random.integers(0, 1 << 63, COORDINATES, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes, size: int) -> np.ndarray:
    """Hashes of the distinct shingles, sorted; fewer than ``size`` words are one shingle."""
    text = text.translate(LOWER)
    space = np.concatenate([[True], IS_SPACE[np.frombuffer(text, np.uint8)], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    words = substring_hashes(text, edges[::2], edges[1::2])
    if not len(words):
        return words
    size = min(size, len(words))
    found = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        found = mixed(found * np.uint64(MULTIPLIER) + words[k:len(words) - size + 1 + k])
    return np.unique(found)


def signature(found: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest hash of the set's members."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 2048):
        part = (found[at:at + 2048, None] ^ FLIPS) * FACTORS
        np.minimum(least, part.min(0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32)


def postings_of(signs: np.ndarray) -> np.ndarray:
    """A hash of each ``ROWS`` coordinates with their values."""
    postings = np.arange(POSTINGS, dtype=np.uint64)
    for k in range(ROWS):
        postings = mixed(postings * np.uint64(MULTIPLIER) + signs[k::ROWS])
    return postings


def _similar_to(sets: list[np.ndarray], percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that gives those of some sets which are similar to the set ``i``."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    members = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    marked = np.zeros(len(members) + 1, bool)

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        own = members[ends[i] - sizes[i]:ends[i]]
        marked[own] = True
        found = [others[:0]]
        # About a million members at a time.
        for part in np.split(others, np.flatnonzero(np.diff(np.cumsum(sizes[others]) >> 20)) + 1):
            to = np.cumsum(sizes[part])
            at = np.repeat(ends[part] - to, sizes[part]) + np.arange(sizes[part].sum())
            common = np.concatenate([[0], np.cumsum(marked[members[at]])])
            both = common[to] - common[to - sizes[part]]
            found.append(part[100 * both >= percent * (sizes[i] + sizes[part] - both)])
        marked[own] = False
        return np.concatenate(found)

    return similar


def link(sets: list[np.ndarray], percent: int, fixed: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links (i, root) that connect exactly the texts which a chain of similar pairs
    connects. With ``fixed``, pairs of two fixed texts needn't be looked at."""
    signs = np.array([signature(s) for s in sets])
    similar = _similar_to(sets, percent)
    least = int(COORDINATES * (percent / 100 - 0.25))
    first = COORDINATES - least + 1
    rest, links = np.arange(len(sets)), []
    while len(rest):
        root, rest = rest[0], rest[1:]
        todo = [root]
        while todo and len(rest):
            i = todo.pop()
            near = rest if fixed is None or not fixed[i] else rest[~fixed[rest]]
            agree = (signs[near, :first] == signs[i, :first]).sum(1)
            near, agree = near[agree > 0], agree[agree > 0]
            near = near[agree + (signs[near, first:] == signs[i, first:]).sum(1) >= least]
            found = similar(i, near).tolist()
            links += [(j, root) for j in found]
            todo += found
            rest = rest[~np.isin(rest, found)]
    return links


def _linked(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """Links inside each (cluster, block) of ``rows`` (cluster, block, id, text, fixed)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        for _, group in groupby(all_rows, key=lambda r: r[:2]):
            ids, sets, fixed = zip(*((r[2], shingles(r[3], size), r[4]) for r in group))
            found = link(list(sets), percent, np.array(fixed) if any(fixed) else None)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in x], pa.int64()) for x in zip(*found)], ["a", "b"])

    return rows.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "id") \
        .select("cluster", "block", "id", "text", "fixed").mapInArrow(run, "a long, b long")


def visits(inside: DataFrame, block: int = BLOCK) -> DataFrame:
    """(id, cluster, block, hosted, fixed): where texts have still to be compared.

    ``inside`` (id, cluster, own, root, postings) has each text's own block and the group
    it belongs to so far. ``hosted`` places are blocks of other texts; at the rest, which
    are named by a posting, only the listed texts meet.
    """
    spark, found = inside.sparkSession, []
    at = inside.select("id", "cluster", "own", "root", F.posexplode("postings").alias("last", "posting"))
    for depth in range(1, DEPTH + 1):
        sizes = at.groupBy("posting", "root").agg(F.count("*").alias("n")).groupBy("posting").agg(
            F.max_by("root", "n").alias("largest"), F.sum("n").alias("texts"),
            (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
        shared = stored(spark, at.join(sizes, "posting"), "shared-postings")
        crowded = F.col("others") > block
        narrow = shared.where((F.col("others") <= NARROW) | crowded if depth == DEPTH else F.col("others") <= NARROW)
        homes = narrow.select("posting", F.col("own").alias("block"), F.col("root").alias("other")).distinct()
        found.append(narrow.where("root != largest").join(homes, "posting").where("root != other and own != block")
                     .select("id", "cluster", "block", F.lit(True).alias("hosted"), F.lit(False).alias("fixed")))
        # The largest group is dealt out in parts, and the others meet each of them.
        parts, fixed = F.ceil(F.col("texts") / block), F.col("root") == F.col("largest")
        found.append(shared.where((F.col("others") > NARROW) & ~crowded).select(
            "id", F.col("posting").alias("cluster"), F.explode(F.when(fixed, F.array(F.pmod(F.xxhash64("id"), parts)))
                                                               .otherwise(F.sequence(F.lit(0).cast("long"), parts - 1)))
            .alias("block"), F.lit(False).alias("hosted"), fixed.alias("fixed")))
        wide = shared.where(crowded)
        if depth == DEPTH or not wide.take(1):
            break
        at = wide.join(inside.select("id", "postings"), "id").select(
            "id", "cluster", "own", "root", "last", "posting", F.posexplode("postings").alias("next", "further")) \
            .where("next > last").select("id", "cluster", "own", "root", F.col("next").alias("last"),
                                         F.xxhash64("posting", "further").alias("posting"))
    return reduce(DataFrame.unionByName, found).distinct()


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80,
                block: int = BLOCK) -> DataFrame:
    """Per document: the size of its shingle set, its group (the smallest id in it) and
    whether it is the one that is kept."""
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                found = shingles(text, size)
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(),
                             postings_of(signature(found)).view(np.int64)))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.binary(), pa.list_(pa.int64()))))],
                ["id", "n", "digest", "postings"])

    signed = stored(spark, source.mapInArrow(sign, "id long, n long, digest binary, postings array<long>"), "signatures")
    alike = signed.where("n > 0 and id is not null")
    posted = alike.groupBy("digest").agg(F.min(F.struct("id", "postings")).alias("first")).select(
        "first.id", F.explode("first.postings").alias("posting"))
    heads = posted.groupBy("posting").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1")
    clusters = components(posted.join(heads, "posting").select(F.col("id").alias("a"), F.col("head").alias("b")))
    clusters = stored(spark, clusters.join(clusters.groupBy("root").count(), "root").select(
        F.col("node").alias("id"), F.col("root").alias("cluster"), F.ceil(F.col("count") / block).alias("blocks")), "clusters")

    texts = source.join(clusters, "id").dropDuplicates(["id"])
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    once = texts.withColumn("block", F.when(F.col("id") == F.col("cluster"), F.sequence(
        F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))).withColumn("block", F.explode("block"))
    links = stored(spark, _linked(once.withColumn("fixed", F.lit(False)), size, percent), "links")

    groups = components(links)
    if clusters.where("blocks > 1").take(1):
        inside = stored(spark, clusters.where("blocks > 1").join(groups.withColumnRenamed("node", "id"), "id", "left").join(
            signed.select("id", "postings").dropDuplicates(["id"]), "id").select(
            "id", "cluster", own.alias("own"), F.coalesce("root", "id").alias("root"), "postings"), "inside")
        places = stored(spark, visits(inside, block), "visits")
        guests = places.where("hosted")
        # A block with many guests receives them in several parts.
        parts = guests.groupBy("cluster", "block").agg(F.ceil(F.count("*") / block).alias("parts"))
        guests = guests.join(parts, ["cluster", "block"]).select(
            "id", "cluster", "block", F.pmod(F.xxhash64("id", F.lit(1)), "parts").alias("part"), F.lit(False).alias("fixed"))
        hosts = inside.withColumnRenamed("own", "block").join(parts, ["cluster", "block"]).select(
            "id", "cluster", "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
            F.lit(True).alias("fixed"))
        meetings = places.where("not hosted").select("id", "cluster", "block", F.lit(0).cast("long").alias("part"), "fixed")
        again = hosts.unionByName(guests).unionByName(meetings).withColumn("block", F.xxhash64("block", "part")).join(
            texts.select("id", "text"), "id")
        groups = components(links.unionByName(_linked(again, size, percent)))

    of_first = alike.groupBy("digest").agg(F.min("id").alias("first")).join(groups, F.col("first") == F.col("node"), "left").select(
        "digest", F.coalesce("root", "first").alias("group"))
    return signed.join(of_first, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.coalesce("group", "id")).otherwise(F.col("id")).alias("component_id")) \
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col(id_col)))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                     percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Different texts may share an id, so rows are grouped by a hash of id and text.
    """
    keyed = docs.withColumn("__row", F.when(F.col(id_col).isNotNull(), F.xxhash64(id_col, text_col)))
    rows = near_groups(keyed, "__row", text_col, size, percent).where("__row is not null").select("__row", "component_id")
    named = stored(docs.sparkSession, keyed.select("__row", F.col(id_col).alias("__id")).distinct().join(
        rows.distinct(), "__row"), "near-rows")
    stay = named.groupBy("component_id").agg(F.min(F.struct("__id", "__row")).alias("first")).select("first.__row")
    return keyed.join(named.join(stay, "__row", "left_anti"), "__row", "left_anti").select(docs.columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles."""
    return near_groups(table(spark, data_dir, "documents"), size=3, percent=85)
