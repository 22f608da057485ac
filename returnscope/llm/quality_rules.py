"""Keep or drop every text by simple counts and an n-gram likelihood ratio.

Words and word pairs are hashed to ``SLOTS`` slots. Their shares among trusted
texts and among all texts give two multinomials; a text's ratio is the mean
logarithm of trusted over raw probability of its n-grams, so texts of any
length compare. Texts below a fixed ratio are dropped, and so are very short
and very repetitive ones.

All of it is column expressions. The slot counts combine before the shuffle,
and only the table of ``SLOTS`` ratios passes through the driver. Texts that are
surely not trusted are told by a bitmap of fixed size, so that only the others
are joined with the ids of trusted texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 14
LEAST_RATIO = -0.06
BLANKS = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Bits of the filter of trusted ids (512 kB). With more than a few million
# trusted ids most texts pass it and are joined; results stay the same.
FILTER_BITS = 1 << 22


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def _slots(own: Column) -> Column:
    """Slots of the words and of the pairs of neighbours."""
    def slot(*parts: Column) -> Column:
        return F.pmod(F.xxhash64(*parts), F.lit(SLOTS)).cast("int")

    pairs = F.zip_with(F.slice(own, 1, F.greatest(F.size(own) - 1, F.lit(0))),
                       F.slice(own, 2, F.size(own)), lambda a, b: slot(a, b))
    return F.concat(F.transform(own, lambda a: slot(a)), pairs)


def repeated_words(own: Column) -> Column:
    """Number of words in windows of ``WINDOW`` words found twice or more."""
    def covered(windows: Column) -> Column:
        by_hash = F.array_sort(F.transform(
            windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        twice = _bound(by_hash, lambda s: F.transform(
            F.filter(s, lambda x, i: (x["hash"] == F.get(s, i - 1)["hash"])
                     | (x["hash"] == F.get(s, i + 1)["hash"])), lambda x: x["at"]))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            F.array_sort(twice), start,
            lambda sum_, at: F.struct(
                (sum_["words"] + F.least(F.lit(WINDOW), at - sum_["last"])).alias("words"),
                at.alias("last")),
            lambda sum_: sum_["words"])

    windows = F.transform(F.sequence(F.lit(1), F.size(own) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(own, i, WINDOW)))
    return F.when(F.size(own) > WINDOW, _bound(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))).otherwise(0)


def _id_bit() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1


def perhaps_in(ids: DataFrame) -> Column:
    """Whether a row's ``doc_id`` may be one of ``ids``: true for all of them and
    for few others."""
    at = _id_bit()
    found = ids.groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    size = 32768 // 8
    table = bytearray(FILTER_BITS // 8)
    for part, bits in found:
        table[(part - 1) * size:part * size] = bits
    byte = F.substring(F.lit(bytes(table)), (F.floor((at - 1) / 8) + 1).cast("int"), F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.getbit(value, F.pmod(at - 1, F.lit(8)).cast("int")) == 1


def _slot_counts(docs: DataFrame) -> dict[int, int]:
    slots = docs.select(F.explode(_bound(words(F.col("text")), _slots)).alias("slot"))
    return dict(slots.groupBy("slot").count().collect())


def slot_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Logarithm of trusted over raw probability per slot. ``trusted`` has the
    ``doc_id`` of trusted texts; with none of them all ratios are 0."""
    ids = trusted.select("doc_id").where(F.col("doc_id").isNotNull())
    good = docs.select("doc_id", "text").where(perhaps_in(ids)).join(ids, "doc_id", "left_semi")
    raw, own = _slot_counts(docs), _slot_counts(good)
    raw_total, trusted_total = sum(raw.values()), sum(own.values())
    ratios = [0.0] * SLOTS
    for slot, count in raw.items():
        # Trusted counts are smoothed by as many draws from the raw shares as
        # there are slots.
        share = (own.get(slot, 0) + SLOTS * count / raw_total) / (trusted_total + SLOTS)
        ratios[slot] = round(math.log(share * raw_total / count), 5)
    return ratios


def judge(docs: DataFrame, trusted: DataFrame, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """The counts, the ratio and the verdict ``kept`` for every row of ``docs``.

    Null, empty and blank texts have no words and are not kept; repeated rows
    get the same verdict.
    """
    ratios = slot_ratios(docs, trusted)
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def measured(own: Column) -> Column:
        ratio = _bound(_slots(own), lambda slots: F.aggregate(
            slots, F.lit(0.0), lambda sum_, slot: sum_ + F.get(table, slot)) / F.size(slots))
        return F.struct(
            F.size(own).cast("long").alias("n_words"),
            F.length(F.array_join(own, "")).cast("long").alias("word_chars"),
            repeated_words(own).cast("long").alias("n_repeat_words"),
            F.when(F.size(own) > 0, ratio).alias("ratio"))

    return (docs.select(
        "doc_id", _bound(words(text), measured).alias("m"),
        (F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]+", ""))).cast("long")
        .alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"))
        .select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines",
                "m.n_repeat_words", F.expr("m.n_words < 20 OR 100 * m.n_repeat_words > 30 * m.n_words")
                .alias("base_failed"), "m.ratio")
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)))
