"""Benchmark passages inside documents, by a prefix-filtered join of shingles.

A benchmark item is cut into windows of 13 consecutive words; a shorter item is one window. A
document can hold a window only if it holds the window's rarest shingle, so only that one is
joined. Its place in the window then fixes where the window would start, which must lie within
the document, and the words there are compared one by one.

Most documents share no shingle with any item. A bit array of fixed size, built from the items'
shingles, sorts these out while the documents are read; what passes by chance falls out in the
join, so a benchmark too large for the array costs time but changes no result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

WINDOW = 13
SHINGLE = 4
BIT_WORDS = 32_768
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_words(text: str | Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case; none for NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def _shingle(hashes: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(hashes, at + i) for i in range(width)])


def _bit(shingle: Column, bits: Column, shift: int) -> Column:
    word = F.get(bits, F.shiftrightunsigned(shingle, shift).bitwiseAND(F.lit(BIT_WORDS - 1)).cast("int"))
    return F.call_function("getbit", word, F.shiftrightunsigned(shingle, shift + 15).bitwiseAND(F.lit(63)).cast("int")) == 1


def _bit_array(shingles: DataFrame) -> Column:
    """Two bits for each value of ``shingle``, as an array of ``BIT_WORDS`` integers."""
    places = shingles.select(F.explode(F.array(*[
        F.struct(F.shiftrightunsigned("shingle", s).bitwiseAND(F.lit(BIT_WORDS - 1)).alias("id"),
                 F.shiftrightunsigned("shingle", s + 15).bitwiseAND(F.lit(63)).cast("int").alias("bit"))
        for s in (0, 32)])).alias("p")).select("p.*")
    set_bits = places.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    dense = shingles.sparkSession.range(BIT_WORDS).join(set_bits, "id", "left").select(
        "id", F.coalesce("bits", F.lit(0)).alias("bits"))
    return dense.agg(F.array_sort(F.collect_list(F.struct("id", "bits")))["bits"].alias("bits")).scalar()


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of each document stands in the benchmark.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``item_ids`` (of the items with such windows, sorted as strings) and
    ``contaminated`` (hits are a twentieth of the words or more). NULL and empty texts have no
    words and no hits; an item without an id hits words but is not listed.
    """
    shared_dir(documents.sparkSession)
    items = benchmark.select(F.col(item_id).cast("string").alias("item_id"), text_words(item_text).alias("words")).where(
        F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(WINDOW))
    windows = items.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("words") - size))).select(
        "item_id", F.slice("words", F.col("at") + 1, size).alias("words")).withColumn(
        "window", F.array_join("words", " ")).checkpoint()
    widths = sorted(r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect())

    distinct = windows.select("window", "words").distinct().withColumn(
        "hashes", F.transform("words", lambda w: F.xxhash64(w)))
    by_width = [distinct.where(F.least(F.size("words"), F.lit(SHINGLE)) == width).select(
        "window", F.size("words").alias("size"), F.explode(F.transform(
            F.sequence(F.lit(0), F.size("words") - width),
            lambda i: F.struct(i.alias("offset"), _shingle(F.col("hashes"), i, width).alias("shingle")))).alias("s"))
        for width in widths] or [distinct.select("window", F.lit(0).alias("size"), F.struct(
            F.lit(0).alias("offset"), F.lit(0).cast("long").alias("shingle")).alias("s"))]
    window_shingles = reduce(DataFrame.unionAll, by_width).select("window", "size", "s.*")

    # One pass over the documents; the words stay only where some shingle may be an item's.
    bits = F.col("bits")
    hashed = documents.select(F.col(doc_id).alias("doc_id"), text_words(text).alias("words"),
                              F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text)).alias("text_id")).withColumn(
        "hashes", F.transform("words", lambda w: F.xxhash64(w))).withColumn(
        "bits", _bit_array(window_shingles.select("shingle").distinct()))
    found = [F.filter(F.transform(
        F.when(F.size("hashes") >= width, F.sequence(F.lit(0), F.size("hashes") - width)).otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(i.alias("at"), _shingle(F.col("hashes"), i, width).alias("shingle"))),
        lambda s: _bit(s["shingle"], bits, 0) & _bit(s["shingle"], bits, 32)) for width in widths]
    found = F.concat(*found) if found else F.array().cast("array<struct<at:int,shingle:bigint>>")
    scanned = hashed.select("doc_id", "text_id", F.size("words").alias("n_words"), found.alias("found"), "words").withColumn(
        "words", F.when(F.size("found") > 0, F.array_join("words", " "))).checkpoint()

    shingles = scanned.where(F.size("found") > 0)
    counts = shingles.select(F.explode("found.shingle").alias("shingle")).groupBy("shingle").count()
    rarest = window_shingles.join(counts, "shingle").groupBy("window", "size").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("r")).select("window", "size", "r.shingle", "r.offset")

    first = F.greatest(F.col("at") - (WINDOW - 1), F.lit(0))
    places = shingles.dropDuplicates(["text_id"]).select("text_id", F.split("words", " ").alias("words"), F.explode("found").alias("s")).select(
        "text_id", "words", "s.*").select("text_id", "at", "shingle", first.alias("first"), F.slice(
            "words", first + 1, F.col("at") - first + WINDOW).alias("near"))
    start = F.col("at") - F.col("offset")
    within = (start >= F.col("first")) & (start + F.col("size") <= F.col("first") + F.size("near"))
    same = F.array_join(F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("size")), " ") == F.col("window")
    hits = places.join(rarest, "shingle").where(within & same).select(
        "text_id", start.alias("start"), "size", "window").checkpoint()

    covered = hits.select("text_id", "start", "size").distinct().groupBy("text_id").agg(F.size(F.array_distinct(F.flatten(
        F.transform(F.collect_list(F.struct("start", "size")),
                    lambda r: F.sequence(r["start"], r["start"] + r["size"] - 1))))).alias("n_hit"))
    listed = hits.select("text_id", "window").distinct().join(
        windows.select("window", "item_id").distinct(), "window").groupBy("text_id").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return scanned.select("doc_id", "text_id", F.col("n_words").cast("long").alias("n_words")).join(
        covered.join(listed, "text_id"), "text_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))
