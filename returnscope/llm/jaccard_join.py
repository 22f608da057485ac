"""Find all documents whose word shingles are nearly the same.

Two documents link when their sets of five-word shingles have a Jaccard
similarity of at least ``percent`` / 100. The join is exact and works with a
token-group matrix:

1. Documents with equal sets are collapsed to the one with the smallest id.
2. Of each set only a part is looked at, rare shingles first: as many as
   guarantee that the parts of two linked sets have at least ``SHARED`` shingles
   (for small sets a tenth of the smaller one) in common; see ``_n_looked_at``.
   Documents that share a shingle are put into groups of similar documents, by
   the smallest document they share one with; large groups are cut into parts of
   about ``group_docs``.
3. The matrix holds each group's union of these shingles. A document's overlap
   with the union bounds its overlap with every member, so a group is opened
   only for documents that have enough shingles in common with it.

No task sees more than two groups, and each comparison returns a spanning
tree of its links instead of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from returnscope.llm.components import connected_components
from returnscope.llm.hashing import lower_word_hashes, run_hashes
from returnscope.llm.packed_text import in_steps, packed_texts, passing, unpacked
from returnscope.llm.stored import key_filter, stored

WIDTH = 5
PERCENT = 80
GROUP_DOCS = 256
# A shingle is common if it is in at least one of so many documents. There are
# at most COMMON times the mean set size of them, whatever the table's size.
COMMON = 1000
# Odds of two hashes being equal by chance, as a power of two. Nothing here is
# surer than that.
CHANCE = 64
SHARED = 9


def shingle_sets(texts: list[bytes], width: int = WIDTH) -> list[np.ndarray]:
    """Per text: sorted distinct hashes of the runs of ``width`` words, ASCII
    letters lower-cased; fewer words count as one run, no words as none."""
    words, at = lower_word_hashes(texts)
    runs, sets = run_hashes(words, width), []
    for start, end in zip(at[:-1].tolist(), at[1:].tolist()):
        own = (runs[start:end - width + 1] if end - start >= width
               else run_hashes(words[start:end], end - start) if end > start else words[:0])
        own = np.sort(own)
        sets.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return sets


def _utf8(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.binary()).to_pylist()


@cache
def _random_part(percent: int) -> int:
    """How many shingles in random order are enough for two linked sets to have
    ``SHARED`` of them in common, but for a chance of 1 in 2 ** ``CHANCE``.

    Of the shingles in either set, at most ``100 - percent`` percent are not in
    both. Up to half as many again are allowed for, as common shingles are left
    out. Hoeffding's bound for draws without replacement gives the number."""
    both = 1 - 1.5 * (100 - percent) / 100
    if not 0 < both < 1:
        return 1 << 62
    for number in range(SHARED, 1 << 16):
        part = (SHARED - 1) / number
        odds = part * np.log(part / both) + (1 - part) * np.log((1 - part) / (1 - both))
        if part < both and number * odds >= CHANCE * np.log(2):
            return number
    return 1 << 62


def _n_looked_at(size: int, n_rare: int, percent: int) -> int:
    """How many shingles of a set are looked at, in the order rare ones by their
    hash, then common ones.

    Two linked sets differ in few shingles, so that many more than the larger
    set can have for itself are always enough (three tenths at 80 percent). Of a
    large set with few common shingles a fixed number does, as the order by
    hash is random."""
    always = size - -(-size * percent // 100) + 1 + size // 10
    enough = _random_part(percent)
    # Shingles in only one of two linked sets, against the rare ones in either.
    apart = size * (100 / percent - 1)
    partner = size * percent // 100
    known = partner - -(-partner * percent // 100) + 1 + partner // 10 >= enough
    return enough if known and apart <= 1.5 * (100 - percent) / 100 * n_rare else always


def _common_shingles(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of many documents with about their numbers, sorted by shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # All shingles of the batch in one array, which is sorted in place: equal
            # ones are neighbours.
            found = np.concatenate([own for step in in_steps([batch])
                                    for own in shingle_sets(_utf8(step.column(0)), width)])
            found.sort()
            times = max(4, batch.num_rows // (2 * COMMON))
            often = np.unique(found[times - 1:][found[times - 1:] == found[:1 - times]])
            counts = np.searchsorted(found, often, "right") - np.searchsorted(found, often)
            yield pa.RecordBatch.from_arrays([pa.array(often.view(np.int64)), pa.array(counts)],
                                             names=["shingle", "docs"])

    least = F.greatest(F.lit(8), F.lit(docs.count() // COMMON))
    rows = (docs.select("text").mapInArrow(run, "shingle long, docs long")
            .groupBy("shingle").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least)
            .toPandas())
    shingles = rows["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["docs"].to_numpy(np.int64)[order]


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and hash of its set, and the shingles to look at."""
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, numbers = common.value
        for batch in in_steps(batches):
            size, whole, first = [], [], []
            for own in shingle_sets(_utf8(batch.column(1)), width):
                size.append(len(own))
                whole.append(xxhash.xxh3_64_intdigest(own.tobytes()))
                n_rare = len(own)
                if len(shingles) and len(own):
                    at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
                    often = np.where(shingles[at] == own, numbers[at], 0)
                    n_rare -= np.count_nonzero(often)
                    if n_rare < len(own):
                        own = own[np.lexsort((own, often))]
                first.append(own[:_n_looked_at(len(own), n_rare, percent)].view(np.int64))
            ends = np.cumsum([0, *map(len, first)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()),
                 pa.array(np.array(whole, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                          pa.array(np.concatenate(first)))],
                names=["doc_id", "n_shingles", "set_hash", "looked_at"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_hash long, looked_at array<long>")


def _looked_at(sets: DataFrame, chosen) -> DataFrame:
    """``doc_id, shingle`` of the documents that pass the filter ``chosen``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_steps(batches):
            batch = batch.filter(pa.array(passing(chosen.value, batch.column(0))))
            lists = batch.column(1)
            ids = np.repeat(batch.column(0).to_numpy(), lists.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(ids), lists.flatten()],
                                             names=["doc_id", "shingle"])

    return sets.select("doc_id", "looked_at").mapInArrow(run, "doc_id long, shingle long")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Numbers of common shingles of each left and each right set."""
    shared = np.intersect1d(np.unique(np.concatenate(left)), np.unique(np.concatenate(right)))
    total = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 8192):
        block = shared[start:start + 8192]
        total += _members(left, block) @ _members(right, block).T
    return total.astype(np.int64)


def _members(sets: list[np.ndarray], block: np.ndarray) -> np.ndarray:
    out = np.zeros((len(sets), len(block)), np.float32)
    for row, own in zip(out, sets):
        own = own[np.searchsorted(own, block[0]):np.searchsorted(own, block[-1], "right")]
        at = np.searchsorted(block, own)
        row[at[block[at] == own]] = 1
    return out


def links_between(queries: list[np.ndarray], group: list[np.ndarray],
                  percent: int) -> list[tuple[int, int]]:
    """Pairs (query, member) of linked sets. A query is compared with the
    members only if it has enough shingles in common with all of them."""
    if not queries or not group:
        return []
    union = np.unique(np.concatenate(group))
    need = [-(-len(q) * percent // 100) for q in queries]
    opened = [i for i, q in enumerate(queries)
              if np.isin(q, union, assume_unique=True).sum() >= need[i]]
    if not opened:
        return []
    both = _overlaps([queries[i] for i in opened], group)
    sizes = np.array([len(queries[i]) for i in opened])[:, None] + [len(g) for g in group]
    return [(opened[i], j) for i, j in np.argwhere(100 * both >= percent * (sizes - both)).tolist()]


def _compare(width: int, percent: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        first, second = (k.as_py() for k in key)
        ids = table.column("doc_id").to_pylist()
        sets = shingle_sets([t.encode() for t in unpacked(table.column("packed"),
                                                          table.column("size"))], width)
        at = [[i for i, g in enumerate(table.column("group").to_pylist()) if g == side]
              for side in (first, second)]
        root = {i: i for i in ids}

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        for i, j in links_between([sets[i] for i in at[0]], [sets[j] for j in at[1]], percent):
            a, b = sorted((find(ids[at[0][i]]), find(ids[at[1][j]])))
            root[b] = a
        tree = [(i, find(i)) for i in root if find(i) != i]
        return pa.table({"a": pa.array([a for a, _ in tree], pa.int64()),
                         "b": pa.array([b for _, b in tree], pa.int64())})

    return run


def similar_documents(docs: DataFrame, percent: int = PERCENT, width: int = WIDTH,
                      group_docs: int = GROUP_DOCS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached by links,
    the document itself included. Null, empty and blank texts have no shingles
    and link with nothing. Repeated rows are each returned; different texts
    under one id count as one document that has the links of both.
    """
    sets = stored(_sets(docs, width, percent))
    # One document stands for all with the same set.
    chosen = stored(sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
                    .groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("doc_id")))
    looked_at = _looked_at(sets.where("n_shingles > 0"), key_filter(chosen.select("doc_id")))
    sharing = Window.partitionBy("shingle")
    near = stored(looked_at.select("*", F.min("doc_id").over(sharing).alias("low"),
                                   F.max("doc_id").over(sharing).alias("high"))
                  .where("low < high").drop("high"))

    home = near.groupBy("doc_id").agg(F.min("low").alias("home"))
    parts = home.groupBy("home").agg(F.ceil(F.count("*") / group_docs).alias("parts"))
    groups = home.join(parts, "home").select(
        "doc_id", F.xxhash64("home", F.expr("pmod(xxhash64(doc_id), parts)")).alias("group"))
    # The smaller one of two linked sets has at least ``percent`` of the larger.
    need = F.least(F.lit(SHARED), F.floor(F.floor(F.col("n_shingles") * percent / 100) / 10) + 1)
    own = stored(near.select("doc_id", "shingle").join(groups, "doc_id").join(
        chosen.groupBy("doc_id").agg(F.min(need).alias("need")), "doc_id"))
    matrix = own.select("shingle", F.col("group").alias("other")).distinct()
    opened = stored(own.join(matrix, "shingle").groupBy("doc_id", "group", "other", "need").count()
                    .where("count >= need")
                    .select("doc_id", "group", F.least("group", "other").alias("first"),
                            F.greatest("group", "other").alias("second")))
    texts = (packed_texts(docs, key_filter(opened.select("doc_id"))).repartition("doc_id")
             .distinct())
    links = (texts.join(opened, "doc_id").groupBy("first", "second")
             .applyInArrow(_compare(width, percent), "a long, b long"))

    # An id with several texts joins the classes of all of them.
    several = (sets.where("n_shingles > 0").groupBy("doc_id")
               .agg(F.min("set_hash").alias("low"), F.max("set_hash").alias("high"))
               .where("low < high").select("doc_id"))
    first = chosen.select("set_hash", "n_shingles", F.col("doc_id").alias("b"))
    same_id = (sets.join(several, "doc_id").join(first, ["set_hash", "n_shingles"])
               .select(F.col("doc_id").alias("a"), "b"))

    found = connected_components(links.unionByName(same_id))
    classes = chosen.select("set_hash", "n_shingles", F.col("doc_id").alias("node")).join(
        found, "node", "left").select("set_hash", "n_shingles",
                                      F.coalesce("component", "node").alias("component_id"))
    return (sets.select("doc_id", "n_shingles", "set_hash")
            .join(classes, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component_id", "doc_id").alias("component_id")))
