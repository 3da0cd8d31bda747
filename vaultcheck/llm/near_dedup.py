"""Near-duplicate documents by SetSketch registers over word shingles.

Each document's set of shingles is summarised by registers: for every register the smallest of
exponentially distributed hash values, kept as the exponent of a base close to 1 and truncated.
Equal registers are likelier the more two sets share, so documents that agree on a whole band of
registers become candidates. Within a group of candidates, the numbers of larger, smaller and
equal registers give the likeliest similarity of a pair, and pairs that may reach the threshold
are confirmed on their full sets.

Documents with equal sets are one row from the start. A group of candidates too large for one
task is cut into blocks and every pair of blocks is compared, so groups of any size are searched
in full. A task returns only links that join what it had not joined yet, never all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .components import connected_components
from .words import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
REGISTERS = 144
BAND = 6
BASE = 1.001
RATE = 20.0
LARGEST = 2**16 - 2

# How far below the threshold a pair's estimate may lie and still be confirmed on the full
# sets: five standard errors of an estimate from this many registers.
DOUBT = 0.15

# What one task compares at once.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 1_500

_SEEDS = np.random.default_rng(20).integers(0, 2**64, REGISTERS, dtype=np.uint64)
_FACTORS = np.random.default_rng(21).integers(0, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The SetSketch of a set of hashes; the larger registers of two sketches are their union's."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 64):
        values = shingles[start:start + 64, None] * _FACTORS
        values ^= _SEEDS
        np.minimum(least, values.min(axis=0), out=least)
    share = (least.astype(np.float64) + 1) / 2.0**64
    exponential = -np.log1p(-np.minimum(share, 1 - 1e-12)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST + 1).astype(np.uint16)


def likely_similarity(larger: np.ndarray, smaller: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of one set and others, from their registers.

    ``larger`` and ``smaller`` count the registers in which the one set's value lies above and
    below the other's; ``size`` and ``sizes`` are the sets' sizes.
    """
    share = size / (size + sizes)
    other = 1 - share
    chance = lambda x: -np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        above, below = chance(share - other * j), chance(other - share * j)
        terms = (larger, above), (smaller, below), (REGISTERS - larger - smaller, 1 - above - below)
        return sum(n * np.log(np.maximum(p, 1e-12)) for n, p in terms)

    low, high = np.zeros(len(sizes)), np.minimum(share / other, other / share)
    for _ in range(24):
        left, right = low + (high - low) / 3, high - (high - low) / 3
        better = likelihood(left) < likelihood(right)
        low, high = np.where(better, left, low), np.where(better, high, right)
    return (low + high) / 2


def joining_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of at least ``percent`` similarity that connect all that are connected.

    The sets with the most likely partners come first: the original of many copies joins nearly
    all of them, and only what is not joined yet is compared further.
    """
    sketches = np.stack([registers(s) for s in sets])
    sizes = np.array([len(s) for s in sets])
    least = percent / 100 - DOUBT
    partners = np.array([(np.count_nonzero(sketches == row, axis=1) >= least * REGISTERS).sum() for row in sketches])
    group, links = np.arange(len(sets)), []
    for i in np.argsort(-partners, kind="stable"):
        if partners[i] < 2:
            break
        open_ = np.flatnonzero((group != group[i]) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        open_ = open_[np.count_nonzero(sketches[open_] == sketches[i], axis=1) >= (least - 0.05) * REGISTERS]
        if not len(open_):
            continue
        larger = np.count_nonzero(sketches[i] > sketches[open_], axis=1)
        smaller = np.count_nonzero(sketches[i] < sketches[open_], axis=1)
        open_ = open_[likely_similarity(larger, smaller, sizes[i], sizes[open_]) >= least]
        for part in np.array_split(open_, len(open_) // 256 + 1):
            if not len(part):
                continue
            theirs = np.concatenate([sets[j] for j in part])
            at = np.minimum(np.searchsorted(sets[i], theirs), sizes[i] - 1)
            shared = np.add.reduceat(sets[i][at] == theirs, np.concatenate([[0], np.cumsum(sizes[part])[:-1]]), dtype=np.int64)
            for j in part[100 * shared >= percent * (sizes[i] + sizes[part] - shared)]:
                if group[j] != group[i]:
                    links.append((int(i), int(j)))
                    group[group == group[j]] = group[i]
    return links


def _sketched(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        shingles = shingle_hashes(word_hashes(text), SHINGLE_WORDS)
        if len(shingles):
            rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), registers(shingles).tobytes()))
        else:
            rows.append((0, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "set_id", "registers"])


def _shingle_set(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: shingle_hashes(word_hashes(text), SHINGLE_WORDS).tobytes())


def near_duplicates(documents: DataFrame, percent: int = 85, doc_id: str = "doc_id", text: str = "text",
                    band: int = BAND) -> DataFrame:
    """Each document's set size and group of near-duplicates.

    Two documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least ``percent``; shorter texts are one shingle. Returns one row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable by links) and ``kept`` (whether
    the row is that document). Texts that are NULL or have no words are linked to nothing. Rows
    that repeat an id are the same document, also with different texts; rows without an id belong
    to the group of their text, or to none if no equal text has an id.

    Candidates share ``band`` registers in a row. At 85 percent and six registers, a pair at the
    threshold is missed with a probability of about 1 in 80,000; lower thresholds need narrower bands
    (at 80 percent, six registers miss 1 in 1,500 and four 1 in 100 million).
    """
    shared_dir(documents.sparkSession)
    sketch = F.pandas_udf(_sketched, "n_shingles long, set_id binary, registers binary")
    shingle_set = F.pandas_udf(_shingle_set, "binary")
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketched = texts.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*").checkpoint()
    distinct = sketched.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers"))
    distinct = distinct.where("id is not null")

    width = 2 * band
    keys = F.array(*[F.xxhash64(F.lit(at), F.substring("registers", at * width + 1, width))
                     for at in range(REGISTERS // band)])
    bands = distinct.select("id", F.explode(keys).alias("key"))
    shared = bands.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id")
    candidates = bands.join(shared, "key").where("id <> first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(candidates).withColumnRenamed("component", "candidates")

    members = groups.join(distinct.select("id", "n_shingles"), "id")
    blocks = members.groupBy("candidates").agg(F.greatest(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES), F.ceil(F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = groups.join(blocks, "candidates").withColumn("own", own).withColumn("other", F.explode(F.expr(
        "if(blocks = 1, array(0), filter(sequence(0, blocks - 1), b -> b <> own))")))
    members = members.select("id", "candidates", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"))
    wanted = groups.select("id")
    sets = texts.join(wanted, texts["doc_id"] == wanted["id"], "left_semi").select(
        F.col("doc_id").alias("id"), shingle_set("text").alias("shingles"))

    def joined(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows["shingles"].str.len() > 0]
        ids = rows["id"].to_numpy()
        links = joining_links([np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent) if len(rows) else []
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"])

    links = members.join(sets, "id").groupBy("candidates", "p", "q").applyInPandas(joined, "a long, b long")
    linked = connected_components(links)
    by_set = distinct.select("set_id", "id").join(linked, "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component"))
    return sketched.drop("registers").join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("component", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept"))
