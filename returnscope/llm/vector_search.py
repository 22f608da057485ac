"""Find the nearest vectors by inner product with an inverted multi-index.

The two halves of all vectors are quantised separately, so that ``CENTROIDS``
centroids per half give CENTROIDS ** 2 cells. A query goes through the pairs
of centroids from the nearest one on, by the sum of both halves' distances
with a heap, until the visited cells hold ``share`` of all vectors and enough
for a full answer; the entries of these cells are ranked by their exact inner
product. How large a share is needed is measured on a sample: vectors without
any clusters need a large one for a high recall, clustered ones a small one.

Neighbouring cells make up blocks of about equal size, and large cells are
divided among several. Every vector is sent to its one block, and a query only
to the blocks of the cells that it visits. A task keeps one block in memory
while the queries stream past it.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.llm.stored import stored

CENTROIDS = 64
# The centroids are fitted on about so many vectors, chosen by a hash.
SAMPLE_ROWS = 20_000
# The share to visit is measured with about so many queries on that sample.
SAMPLE_QUERIES = 1_000
RECALL = 0.95
# Vectors in a block, at most about; small tables still get MIN_BLOCKS blocks.
BLOCK = 50_000
MIN_BLOCKS = 16
# Queries compared with a block at a time.
TOGETHER = 100


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the vectors that have the
    table's usual length, only finite components and not only zeros."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "vec_id IS NOT NULL AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
        " AND exists(embedding, x -> x != 0)")
    length = rows.agg(F.mode(F.size("embedding"), True)).first()[0]
    return rows.where(F.size("embedding") == (length or 0))


def fit(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's rounds from evenly chosen points."""
    centroids = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = assign(points, centroids)
        for j in range(count):
            if (nearest == j).any():
                centroids[j] = points[nearest == j].mean(0)
    return centroids


def assign(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids ** 2).sum(1) - 2 * points @ centroids.T).argmin(1)


def reach(first: np.ndarray, second: np.ndarray, counts: np.ndarray, wanted: int) -> float:
    """The summed distance up to which cells must be visited to see ``wanted``
    vectors; ``counts`` has the number of vectors per cell."""
    a, b = np.argsort(first), np.argsort(second)
    x, y = first[a].tolist(), second[b].tolist()
    sizes = counts[np.ix_(a, b)].tolist()
    heap, seen, distance = [(x[0] + y[0], 0, 0)], 0, 0.0
    while heap and seen < wanted:
        distance, i, j = heappop(heap)
        seen += sizes[i][j]
        if i + 1 < len(x):
            heappush(heap, (x[i + 1] + y[j], i + 1, j))
        if i == 0 and j + 1 < len(y):
            heappush(heap, (x[0] + y[j + 1], 0, j + 1))
    return distance


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sample(rows: DataFrame, total: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of about ``wanted`` of ``total`` rows, chosen by a hash."""
    part = int(min(1.0, wanted / total) * (1 << 30))
    some = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < part).orderBy("vec_id").collect()
    return np.array([r.vec_id for r in some]), np.array([r.embedding for r in some])


class Cells:
    """The cells of the index, with the number of vectors in each."""

    def __init__(self, points: np.ndarray):
        self.half = points.shape[1] // 2
        self.count = max(1, min(CENTROIDS, len(points) // 4))
        self.left = fit(points[:, :self.half], self.count)
        self.right = fit(points[:, self.half:], self.count)

    def fill(self, sizes: np.ndarray) -> None:
        """Count the vectors and divide the cells among blocks."""
        self.sizes, self.total = sizes, int(sizes.sum())
        self.starts = np.cumsum(sizes) - sizes
        self.block = min(BLOCK, -(-self.total // MIN_BLOCKS))
        self.blocks = -(-self.total // self.block)

    def of(self, points: np.ndarray) -> np.ndarray:
        return (assign(points[:, :self.half], self.left) * self.count
                + assign(points[:, self.half:], self.right))

    def distances(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of each query's halves from all centroids."""
        return -queries[:, :self.half] @ self.left.T, -queries[:, self.half:] @ self.right.T

    def block_of(self, ids: np.ndarray, cell: np.ndarray) -> np.ndarray:
        """A cell's vectors are spread over its blocks by their id."""
        mixed = ids.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(24)
        place = self.starts[cell] + (mixed % self.sizes[cell].astype(np.uint64)).astype(np.int64)
        return place // self.block

    def blocks_within(self, first: np.ndarray, second: np.ndarray, limit: float) -> np.ndarray:
        """The blocks of all cells up to a summed distance."""
        near = np.flatnonzero(((first[:, None] + second).ravel() <= limit) & (self.sizes > 0))
        change = np.zeros(self.blocks + 1, np.int64)
        np.add.at(change, self.starts[near] // self.block, 1)
        np.add.at(change, (self.starts[near] + self.sizes[near] - 1) // self.block + 1, -1)
        return np.flatnonzero(np.cumsum(change)[:-1])

    def share_for(self, recall: float, k: int, queries: tuple, sample: tuple) -> float:
        """The share of all vectors to visit, so that ``recall`` of the ``k``
        nearest of the sample are in visited cells."""
        (names, asked), (ids, points) = queries, sample
        cell, needed = self.of(points), []
        for name, query, first, second in zip(names, asked, *self.distances(asked)) if len(names) else ():
            scores = np.where(ids == name, -np.inf, points @ query)
            best = np.argsort(-scores)[:min(k, int((ids != name).sum()))]
            order = np.argsort((first[:, None] + second).ravel())
            seen = np.empty(len(order))
            seen[order] = np.cumsum(self.sizes[order])
            needed.append(seen[cell[best]] / self.total)
        needed = np.concatenate(needed) if needed else np.zeros(0)
        return float(np.quantile(needed, recall, method="higher")) if len(needed) else 1.0


class Block:
    """Vectors of some cells, to be ranked for queries."""

    def __init__(self, cells: Cells, entries: pa.Table):
        entries = entries.sort_by("cell")
        self.cells, self.ids = cells, entries.column("vec_id").to_numpy()
        self.points, self.cell = _matrix(entries.column("embedding")), entries.column("cell").to_numpy()
        starts = np.flatnonzero(np.diff(self.cell, prepend=-1))
        self.runs = list(zip(starts.tolist(), [*starts[1:].tolist(), len(self.cell)]))

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Each query's ``k`` nearest among the cells within its limit."""
        own, out = _matrix(queries.column("embedding")), []
        first, second = self.cells.distances(own)
        limit = queries.column("limit").to_numpy() + 1e-12
        scores = np.full((len(own), len(self.ids)), -np.inf)
        for start, stop in self.runs:
            i, j = divmod(int(self.cell[start]), self.cells.count)
            visiting = np.flatnonzero(first[:, i] + second[:, j] <= limit)
            scores[visiting, start:stop] = own[visiting] @ self.points[start:stop].T
        for name, query, row in zip(queries.column("vec_id").to_numpy(), own, scores):
            row[self.ids == name] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            found = np.flatnonzero((row >= least - 1e-9) & (row > -np.inf))
            # Summed in one order for all, so equal vectors have equal scores.
            exact = (self.points[found] * query).sum(1)
            best = np.lexsort((self.ids[found], -exact))[:k]
            out.append((np.full(len(best), name), self.ids[found][best], exact[best]))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                          names=["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float | None = None,
            recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for every row of ``queries``, without
    the query's own id: ``query_id, rank, vec_id, score``, ties by smaller id.

    Without ``share``, so many vectors are visited as a sample needs for
    ``recall``; a share of 1 gives exact answers. Both tables have ``vec_id``
    and ``embedding``; other columns don't matter. Unusable vectors take no
    part; rows repeated under one id count once, different vectors under one
    id as one of them.
    """
    spark = vectors.sparkSession

    def once(rows: DataFrame) -> DataFrame:
        return stored(usable(rows).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))

    entries, asked = once(vectors), once(queries)
    total, questions = entries.count(), asked.count()
    if not total or not questions:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = _sample(entries, total, SAMPLE_ROWS)
    cells = Cells(sample[1])
    unfilled = spark.sparkContext.broadcast(cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = unfilled.value.of(_matrix(batch.column("embedding")))
                yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32))], names=["cell"])

    sizes = np.zeros(cells.count ** 2, np.int64)
    for row in entries.mapInArrow(place, "cell int").groupBy("cell").count().collect():  # A row per cell.
        sizes[row["cell"]] = row["count"]
    cells.fill(sizes)
    if share is None:
        share = cells.share_for(recall, k, _sample(asked, questions, SAMPLE_QUERIES), sample)
    # One more than ``k``, as the query itself may be among them.
    wanted = max(k + 1, int(np.ceil(share * total)))
    index = spark.sparkContext.broadcast(cells)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = index.value.of(_matrix(batch.column("embedding")))
                block = index.value.block_of(batch.column("vec_id").to_numpy(), cell)
                yield (batch.append_column("cell", pa.array(cell.astype(np.int32)))
                       .append_column("block", pa.array(block.astype(np.int32))))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        counts = own.sizes.reshape(own.count, own.count)
        for batch in batches:
            if batch.num_rows:
                halves = list(zip(*own.distances(_matrix(batch.column("embedding")))))
                limits = [reach(first, second, counts, wanted) for first, second in halves]
                blocks = [own.blocks_within(*half, limit + 1e-12) for half, limit in zip(halves, limits)]
                yield (batch.append_column("limit", pa.array(limits, pa.float64()))
                       .append_column("blocks", pa.array(blocks, pa.list_(pa.int32()))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, block = [], None
        for batch in batches:
            first = batch.column("limit").null_count
            if first:
                entries.append(batch.slice(0, first))
            elif not entries:
                return
            if first < batch.num_rows:
                block = block or Block(index.value, pa.Table.from_batches(entries))
                for start in range(first, batch.num_rows, TOGETHER):
                    yield block.nearest(batch.slice(start, TOGETHER), k)

    schema = "vec_id long, embedding array<double>"
    visits = (asked.mapInArrow(visit, f"{schema}, limit double, blocks array<int>")
              .select("vec_id", "embedding", "limit", F.explode("blocks").alias("block")))
    # A partition is one block: its vectors, which have no limit, then its queries.
    found = (entries.mapInArrow(deal, f"{schema}, cell int, block int")
             .unionByName(visits, allowMissingColumns=True)
             .repartitionById(cells.blocks, "block").sortWithinPartitions(F.col("limit").asc_nulls_first())
             .mapInArrow(compare, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
