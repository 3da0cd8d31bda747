"""Groups of words that differ by one letter, led by the most frequent spelling.

One inserted, deleted or replaced letter leaves one half of a word as it was. So every word is
looked up twice: its first half is matched exactly and the rest with one error, and the same from
its end. The lookups run on FM-indexes, which hold the vocabulary as one delimited text in the order
of its suffixes: each letter read narrows an interval of suffixes.

Words are dealt to index blocks by the letters at the end where matching starts. Each task builds one
block's index and lets the words with the same start stream past it. A block that would grow too large
is cut into several, and its words visit each of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir

# Runs of Latin letters, as Java and Python patterns write them.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLOCK = 20_000
END, DELIMITER = 0, 1


def lower_ascii(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def text_words(documents: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every run of Latin letters in every text as ``word``, with A-Z in lower case; NULL has none."""
    return documents.select(*keep, F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(LETTERS), F.lit(0))).alias("word"))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the words one after the other, above the two marks, and where each word starts."""
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64) + 2
    return points, np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)


class WordIndex:
    """FM-index of distinct words, read from their first letter on."""

    def __init__(self, words: list[str]):
        points, starts = _codes([w[::-1] for w in words])
        text = np.concatenate([np.insert(points, starts, DELIMITER), [END]])
        self.letters, text = np.unique(text, return_inverse=True)
        self.size = len(text)
        order, rank, width = None, text, 1
        while order is None or rank.max() < self.size - 1:
            # Suffixes in order of their first 2 * width letters.
            key = rank * self.size
            key[:-width] += rank[width:] + 1
            order = np.argsort(key, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
            width = min(2 * width, self.size - 1)
        self.before = text[order - 1]
        self.places = np.sort(self.before * self.size + np.arange(self.size))
        self.word = np.searchsorted(np.flatnonzero(text == DELIMITER), order)

    def step(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals after one more letter."""
        return np.searchsorted(self.places, letter * self.size + low), np.searchsorted(self.places, letter * self.size + high)

    def next_letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each interval's possible next letters: (interval, letter, low, high)."""
        width = high - low
        wide = width > len(self.letters)
        count = np.where(wide, len(self.letters), width)
        which = np.repeat(np.arange(len(low)), count)
        place = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        letter = np.where(wide[which], place, self.before[np.minimum(low[which] + place, self.size - 1)])
        pair = np.unique(which * len(self.letters) + letter)
        which, letter = pair // len(self.letters), pair % len(self.letters)
        which, letter = which[letter > DELIMITER], letter[letter > DELIMITER]
        new_low, new_high = self.step(letter, low[which], high[which])
        good = new_high > new_low
        return which[good], letter[good], new_low[good], new_high[good]

    def near(self, words: list[str], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (word asked, word held) with one error after the first ``exact`` letters."""
        points, starts = _codes(words)
        place = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        # Letters that the index lacks match nothing.
        points = np.where(self.letters[place] == points, place, len(self.letters))
        points = np.append(points, -1)
        ends, exact = np.diff(starts), np.asarray(exact)
        asked = np.arange(len(words))
        low, high = (np.full(len(words), x) for x in self.step(np.int64(DELIMITER), np.int64(0), np.int64(self.size)))
        wrong = [np.zeros(0, np.int64)] * 3
        found: list[tuple[np.ndarray, np.ndarray]] = []
        at = 0
        while len(asked) or len(wrong[0]):
            letter = points[starts[asked] + np.minimum(at, ends[asked])]
            later: list[list[np.ndarray]] = []
            free = np.flatnonzero(at >= exact[asked])
            if len(free):
                mine, own = asked[free], letter[free]
                # The same letter put in or left out elsewhere in a run of it gives the same word.
                last = np.where(at > exact[mine], points[starts[mine] + at - 1], -1)
                inside = at < ends[mine]
                which, other, new_low, new_high = self.next_letters(low[free], high[free])
                put = other != last[which]
                wrong = [np.concatenate(x) for x in zip(wrong, (mine[which][put], new_low[put], new_high[put]))]
                changed = inside[which] & (other != own[which])
                later.append([mine[which][changed], new_low[changed], new_high[changed]])
                left_out = inside & (own != last)
                later.append([mine[left_out], low[free][left_out], high[free][left_out]])
            done = at == ends[wrong[0]]
            if done.any():
                first, past = self.step(np.int64(DELIMITER), wrong[1][done], wrong[2][done])
                whole = past > first
                found.append((wrong[0][done][whole], self.word[first[whole]]))
            going = [x[~done] for x in wrong]
            later.append([going[0], *self.step(points[starts[going[0]] + at], going[1], going[2])])
            more = at < ends[asked]
            asked, (low, high) = asked[more], self.step(letter[more], low[more], high[more])
            alive = high > low
            asked, low, high = asked[alive], low[alive], high[alive]
            wrong = [np.concatenate(x) for x in zip(*later)]
            alive = wrong[2] > wrong[1]
            wrong = [x[alive] for x in wrong]
            at += 1
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))


def _near_words(index: WordIndex, held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Per word asked: how many near words the index holds, and the most frequent of them."""
    words, from_end = asked["letters"].tolist(), bool(asked["from_end"].iloc[0])
    half = [len(w) // 2 for w in words]
    mine, theirs = index.near(words, [len(w) - h for w, h in zip(words, half)] if from_end else half)
    near = held["letters"].to_numpy()[theirs]
    out = pd.DataFrame({"asked": mine, "near": near, "near_n": held["n"].to_numpy()[theirs]})
    if from_end and len(out):
        # Words with the same first half were found from the start.
        out = out[[words[i][-half[i]:] != w[-half[i]:] for i, w in zip(mine, near)]]
        out["near"] = out["near"].str[::-1]
    out["word"] = asked["word"].to_numpy()[out["asked"]]
    out = out.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    out["n_near"] = out.groupby("word")["near"].transform("size")
    return out.drop_duplicates("word")[["word", "n_near", "near", "near_n"]]


def near_words(vocabulary: DataFrame, shortest: int, block: int = BLOCK) -> DataFrame:
    """Words that have near words, with their number and the most frequent one: (word, n_near, near, near_n).

    ``vocabulary`` holds distinct words of at least ``shortest`` code points as ``word`` and ``n``.
    """
    size = max(1, -(-vocabulary.count() // block))
    sides = vocabulary.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("from_end")).withColumn(
        "letters", F.when(F.col("from_end"), F.reverse("word")).otherwise(F.col("word"))).withColumn(
        "group", F.pmod(F.xxhash64(F.substring("letters", 1, shortest // 2)), F.lit(size)))
    parts = sides.groupBy("from_end", "group").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"))
    sides = sides.join(parts, ["from_end", "group"])
    own = F.pmod(F.xxhash64("word", F.lit(1)), F.col("parts")).cast("int")
    columns = ["from_end", "group", "part", "asks", "word", "letters", "n"]
    both = sides.withColumn("part", own).withColumn("asks", F.lit(False)).select(*columns).union(
        sides.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).withColumn("asks", F.lit(True)).select(*columns))

    def looked_up(batches):
        """Rows come block by block, words to hold before words to look up."""
        at, held, index = None, [], None
        for batch in batches:
            for place, rows in batch.groupby(["from_end", "group", "part"]):
                if place != at:
                    at, held, index = place, [], None
                if not rows["asks"].all():
                    held.append(rows.loc[~rows["asks"], ["letters", "n"]])
                rows = rows[rows["asks"]]
                if len(rows) and held:
                    if index is None:
                        held = [pd.concat(held, ignore_index=True)]
                        index = WordIndex(held[0]["letters"].tolist())
                    yield _near_words(index, held[0], rows)

    found = both.repartition(2 * size, "from_end", "group", "part").sortWithinPartitions(
        "from_end", "group", "part", "asks").mapInPandas(looked_up, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.near", "best.near_n")


def spelling_variants(words: DataFrame, least: int = 3, shortest: int = 5, ratio: float = 2, word: str = "word",
                      block: int = BLOCK) -> DataFrame:
    """The vocabulary of ``words`` with each word's leading spelling.

    Each row of ``words`` is one occurrence. Words with at least ``shortest`` code points and ``least`` occurrences
    (``n``) count; two are near if they differ by exactly one inserted, deleted or replaced code point. Returns
    per word: ``form``, its most frequent near word (of equals, the first in code-point order) if that occurs at
    least ``ratio`` times as often, else NULL; ``root``, where following the forms ends; ``n``, ``n_near`` (number of
    near words) and ``form_n`` (the form's ``n`` or NULL). NULL words are left out, other columns ignored.
    ``ratio`` must be above 1, so that forms never lead in a circle. An index holds about ``block`` words.
    """
    if ratio <= 1 or shortest < 2:
        raise ValueError("ratio must be above 1 and shortest at least 2")
    shared_dir(words.sparkSession)
    vocabulary = words.select(F.col(word).alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least).checkpoint()
    is_form = F.col("near_n") >= ratio * F.col("n")
    found = vocabulary.join(near_words(vocabulary, shortest, block), "word", "left").select(
        "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near_n")).alias("form_n")).checkpoint()
    # Each round doubles the way that is followed. Counts grow along it, so rounds are few.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                            F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = joined.drop("moved")
        if joined.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
