"""Hard negatives for contrastive training: rows of another label that are nearly as close
to an anchor as its positives.

An anchor's positives are its closest other rows of the same label; the negatives of a
positive are the closest rows of other labels whose score lies within a share of the
positive's. A score is the inner product of two vectors of whole numbers, so it is exact.

Both searches run on a packed R-tree. Rows are dealt into tiles of about equal size by
sort-tile-recursive packing: Spark cuts the first coordinate into slabs and orders each slab
by the second; a task orders its tile by label and by the widest coordinates and cuts it into
leaves. A box bounds every coordinate, hence the inner product with any anchor. The search
takes boxes from a queue, the one with the largest bound first, and leaves out boxes whose
scores lie outside of all wanted windows or strictly below the last place.

Anchors are searched in blocks. Each task takes one block through a share of the tiles, one
tile at a time, and keeps what it has found, so that later tiles are cut off earlier. The
few best rows of each share are then merged. Nothing is capped: any row can be found.

Rows with a null id or label, or with a vector that is null or holds a null or a number that isn't
finite, take no part. Labels are whole numbers. Of rows that repeat an id only the smallest
label and vector count. Shorter vectors are filled up with zeros. Equal scores go by id.
Other columns are ignored whatever their names; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.llm.common import stored, table
from tidings.llm.vectors import complete, matrix, whole

#: Components are kept in steps of one over this.
SCALE = 256
#: Rows in a leaf, boxes in a box above them, rows in a tile, anchors in a block.
LEAF, FANOUT, TILE, BLOCK = 256, 8, 8192, 32768
#: Window without a limit.
ANY = (-(1 << 62), 1 << 62)

PACKED = "block int, share int, tile int, leaf int, ids binary, labels binary, vectors binary, lows binary, highs binary"


def prepared(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label: str | Column = "label",
             scale: int = SCALE) -> DataFrame:
    """``(id, label, vector)`` of the rows that take part, one per id, as whole numbers."""
    label = F.col(label) if isinstance(label, str) else label
    return rows.where(complete(vector_col)).select(
        F.col(id_col).cast("bigint").alias("id"), label.cast("bigint").alias("label"),
        whole(vector_col, scale).alias("vector")).where("id is not null and label is not null") \
        .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("r")).select("id", "r.label", "r.vector")


def tiled(vectors: np.ndarray, labels: np.ndarray, leaf: int = LEAF) -> list[np.ndarray]:
    """Row numbers of each leaf: labels are kept together, then slabs are cut along one
    coordinate after the other, the widest first."""
    widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable") if len(vectors) else []

    def cut(rows: np.ndarray, keys: list) -> Iterator[np.ndarray]:
        leaves = -(-len(rows) // leaf)
        if leaves <= 1 or not keys:
            yield from (rows[i:i + leaf] for i in range(0, len(rows), leaf))
            return
        key, slabs = keys[0], int(np.ceil(leaves ** (1 / min(len(keys), max(1, leaves.bit_length() - 1)))))
        if key is labels:
            slabs = min(leaves, len(np.unique(labels[rows])))
        rows = rows[np.argsort(key[rows], kind="stable")]
        step = leaf * -(-leaves // slabs)
        for i in range(0, len(rows), step):
            yield from cut(rows[i:i + step], keys[1:])

    return list(cut(np.arange(len(vectors)), [labels, *(vectors[:, d] for d in widest)]))


def packed_tree(points: DataFrame, width: int, tile_rows: int = TILE, leaf_rows: int = LEAF) -> tuple[DataFrame, int]:
    """The stored leaves of all tiles, and the number of tiles."""
    tiles = max(1, -(-points.count() // tile_rows))
    first = points.withColumn("x", F.coalesce(F.get("vector", F.lit(0)), F.lit(0)))
    slabs = round(tiles ** 0.5)
    bounds = first.approxQuantile("x", [i / slabs for i in range(1, slabs)], 0.01) if slabs > 1 else []
    slab = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<double>"), lambda b: b <= F.col("x")))
    # The id parts equal vectors, so that no tile gets more than its share.
    dealt = first.withColumn("slab", slab).repartitionByRange(
        tiles, "slab", F.get("vector", F.lit(1)), "id").select("id", "label", "vector")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column(0).to_numpy(), b.column(1).to_numpy(), matrix(b.column(2), width)) for b in batches if len(b)]
        if held:
            ids, labels, vectors = (np.concatenate(x) for x in zip(*held))
            tile = TaskContext.get().partitionId()
            for n, rows in enumerate(tiled(vectors, labels, leaf_rows)):
                yield _row(0, 0, tile, n, ids[rows], labels[rows], vectors[rows])

    return stored(points.sparkSession, dealt.mapInArrow(pack, PACKED), "vector-tree"), tiles


def _row(block: int, share: int, tile: int, leaf: int, *arrays: np.ndarray) -> pa.RecordBatch:
    arrays = [np.ascontiguousarray(a, np.int64).tobytes() for a in arrays] + [b""] * (5 - len(arrays))
    return pa.RecordBatch.from_arrays(
        [pa.array([x], pa.int32()) for x in (block, share, tile, leaf)] + [pa.array([a], pa.binary()) for a in arrays],
        [c.split()[0] for c in PACKED.split(", ")])


def packed_anchors(anchors: DataFrame, width: int, windows: int, block_rows: int = BLOCK) -> tuple[DataFrame, int]:
    """Anchors ``(id, label, vector, lows, highs)`` in blocks, and the number of blocks."""
    blocks = max(1, -(-anchors.count() // block_rows))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, b in enumerate(batches):
            ids, labels, block = (b.column(i).to_numpy() for i in (0, 1, 5))
            vectors = matrix(b.column(2), width)
            lows, highs = (np.array([_filled(x, windows, none) for x in b.column(i).to_pylist()], np.int64)
                           for i, none in ((3, ANY[1]), (4, ANY[0])))
            for at in np.unique(block):
                rows = block == at
                yield _row(at, 0, -1, n, ids[rows], labels[rows], vectors[rows], lows[rows], highs[rows])

    in_block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    return anchors.select("id", "label", "vector", "lows", "highs", in_block).mapInArrow(pack, PACKED), blocks


def _filled(values: list[int], size: int, none: int) -> list[int]:
    return values + [none] * (size - len(values))


class Tree:
    """The boxes of one tile, level by level, and the rows of its leaves."""

    def __init__(self, leaves: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.leaves = leaves
        low = np.array([np.append(v.min(0), labels.min()) for _, labels, v in leaves])
        high = np.array([np.append(v.max(0), labels.max()) for _, labels, v in leaves])
        self.below: list[list[int]] = [[] for _ in leaves]
        lows, highs, level = [low], [high], list(range(len(leaves)))
        while len(level) > 1:
            starts = range(0, len(level), FANOUT)
            self.below += [level[i:i + FANOUT] for i in starts]
            low = np.array([low[i:i + FANOUT].min(0) for i in starts])
            high = np.array([high[i:i + FANOUT].max(0) for i in starts])
            lows.append(low)
            highs.append(high)
            level = list(range(len(self.below) - len(low), len(self.below)))
        self.low, self.high = np.concatenate(lows), np.concatenate(highs)

    def bounds(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product of each vector with a point in each box."""
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        low, high = self.low[:, :-1].T, self.high[:, :-1].T
        return up @ low + down @ high, up @ high + down @ low


class Anchors:
    """A block of anchors with the best ``keep`` rows found so far for each window."""

    def __init__(self, ids, labels, vectors, lows, highs, same_label: bool, keep: int):
        self.ids, self.labels, self.vectors, self.lows, self.highs = ids, labels, vectors, lows, highs
        self.same_label, self.keep = same_label, keep
        self.found = [[[] for _ in low] for low in lows]  # (-score, id), best first
        self.least = lows.min(1)  # no smaller score is wanted any more
        self.most = highs.max(1)

    def search(self, tree: Tree) -> None:
        if not len(self.ids):
            return
        largest = max(np.abs(self.vectors).max(initial=0), 1) * max(np.abs(tree.low[:, :-1]).max(initial=0),
                                                                    np.abs(tree.high[:, :-1]).max(initial=0), 1)
        # Whole numbers of this size are exact as doubles, which multiply faster.
        kind = np.float64 if largest * self.vectors.shape[1] < 1 << 52 else np.int64
        leaves = [(ids, labels, v.astype(kind)) for ids, labels, v in tree.leaves]
        for start in range(0, len(self.ids), 4096):
            vectors = self.vectors[start:start + 4096].astype(kind)
            least, most = tree.bounds(vectors)
            for n, vector in enumerate(vectors):
                self._search_one(start + n, vector, tree, leaves, least[n].tolist(), most[n].tolist())

    def _search_one(self, n: int, vector: np.ndarray, tree: Tree, leaves: list, least: list, most: list) -> None:
        label, root = self.labels[n], len(most) - 1
        queue = [(-most[root], root)]
        while queue:
            bound, box = heapq.heappop(queue)
            if -bound < self.least[n]:
                break
            if box >= len(leaves):
                for b in tree.below[box]:
                    first, last = tree.low[b, -1], tree.high[b, -1]
                    fits = first <= label <= last if self.same_label else not first == label == last
                    if fits and most[b] >= self.least[n] and least[b] <= self.most[n]:
                        heapq.heappush(queue, (-most[b], b))
                continue
            ids, labels, rows = leaves[box]
            scores = rows @ vector
            at = np.flatnonzero((scores >= self.least[n]) & (scores <= self.most[n])
                                & ((labels == label) == self.same_label))
            if len(at):
                self._offer(n, ids[at], scores[at])

    def _offer(self, n: int, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((ids, -scores))
        order = order[ids[order] != self.ids[n]]
        ids, scores = ids[order], scores[order]
        wanted = ANY[1]
        for w, best in enumerate(self.found[n]):
            start = np.searchsorted(-scores, -self.highs[n, w])
            stop = min(start + self.keep, np.searchsorted(-scores, -self.lows[n, w], side="right"))
            if start < stop:
                best += zip((-scores[start:stop]).astype(int).tolist(), ids[start:stop].tolist())
                best.sort()
                del best[self.keep:]
            full = len(best) == self.keep
            wanted = min(wanted, max(self.lows[n, w], -best[-1][0]) if full else self.lows[n, w])
        self.least[n] = wanted

    def results(self) -> pa.RecordBatch:
        rows = [(int(i), w, -s, other) for i, found in zip(self.ids, self.found)
                for w, best in enumerate(found) for s, other in best]
        return pa.RecordBatch.from_arrays(
            [pa.array(x, pa.int64()) for x in (list(zip(*rows)) or [[]] * 4)], ["id", "win", "score", "other"])


def best_in_windows(tree: DataFrame, tiles: int, anchors: DataFrame, width: int, windows: int, same_label: bool,
                    keep: int) -> DataFrame:
    """``(id, win, score, other, place)``: the best ``keep`` rows of each anchor's windows."""
    blocks, count = packed_anchors(anchors, width, windows)
    # Enough shares of the tiles for all cores; more would only find more to merge.
    shares = max(1, min(tiles, -(-2 * tree.sparkSession.sparkContext.defaultParallelism // count)))
    to_blocks = tree.withColumn("share", F.col("tile") % shares).withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    to_shares = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    dealt = to_blocks.unionByName(to_shares).repartition(count * shares, "block", "share") \
        .sortWithinPartitions("block", "share", "tile", "leaf")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(i).to_pylist() for i in range(b.num_columns))))
        for _, mine in groupby(rows, itemgetter(0, 1)):
            block = None
            for tile, parts in groupby(mine, itemgetter(2)):
                arrays = [[np.frombuffer(x, np.int64) for x in row[4:]] for row in parts]
                if tile < 0:
                    ids, labels, vectors, lows, highs = (np.concatenate(x) for x in zip(*arrays))
                    block = Anchors(ids, labels, vectors.reshape(-1, width), lows.reshape(-1, windows).copy(),
                                    highs.reshape(-1, windows), same_label, keep)
                elif block is not None:
                    block.search(Tree([(i, labels, v.reshape(-1, width)) for i, labels, v, _, _ in arrays]))
            if block is not None:
                yield block.results()

    found = dealt.mapInArrow(search, "id bigint, win bigint, score bigint, other bigint")
    # At most ``keep`` rows from each share meet here.
    place = F.row_number().over(Window.partitionBy("id", "win").orderBy(F.desc("score"), "other"))
    return found.withColumn("place", place).where(F.col("place") <= keep)


def mine_negatives(points: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """Hard negatives of ``anchors`` among ``points``, both ``prepared`` tables.

    Per anchor, its best ``positives`` rows of the same label; for each of them, the best
    ``negatives`` rows of other labels that score from ``percent[0]`` to ``percent[1]`` per
    cent of it. A positive without any such row is left out.
    """
    spark = points.sparkSession
    width = max(1, points.agg(F.max(F.size("vector"))).first()[0] or 1)
    tree, tiles = packed_tree(points, width)
    none, all_ = (F.array(F.lit(x).cast("bigint")) for x in ANY)
    close = stored(spark, best_in_windows(tree, tiles, anchors.withColumns({"lows": none, "highs": all_}), width, 1,
                                          True, positives), "positives")
    windows = close.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "score"))).alias("p")).select(
        "id", F.transform("p", lambda p: F.ceil(p["score"] * percent[0] / F.lit(100))).alias("lows"),
        F.transform("p", lambda p: F.floor(p["score"] * percent[1] / F.lit(100))).alias("highs"))
    found = best_in_windows(tree, tiles, anchors.join(windows, "id"), width, positives, False, negatives)
    return found.select("id", (F.col("win") + 1).alias("p"), F.col("place").alias("rank"), F.col("other").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(
        close.select("id", F.col("place").cast("bigint").alias("p"), F.col("other").alias("positive_id"),
                     F.col("score").alias("positive_score")), ["id", "p"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; a seventh of the labels count as the next one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    points = stored(spark, prepared(table(spark, data_dir, "embeddings"), label=label), "points")
    return mine_negatives(points, points.where("id % 50 = 0"))
