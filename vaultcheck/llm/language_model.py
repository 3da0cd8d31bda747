"""Log probabilities of whole texts under a hashed maximum-entropy language model.

The model gives a word's probability in two factors: that of its class after the words before it,
a softmax over hashed features (the previous word, the one before that, and both classes
together), and the word's share within its class. Classes gather words that follow the same frequent
words. All counts cover all training texts. The feature weights are learned by gradient steps that
each task takes over its own texts, averaged over the tasks by their numbers of words.

The most frequent words have ids of their own and are scored in numpy batches. Other words form one
class; their counts are joined, so the vocabulary may be of any size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .words import words

# Frequent words with ids of their own; id 0 stands for all others.
FREQUENT = 65_535
# The end of a text counts as a word; no word holds a blank.
END = b" "
ANCHORS = 24
SINGLE_CLASSES = 12
GROUPED_CLASSES = 19
BUCKETS = 8_192
STEP_WORDS = 4_096
RATE = 0.5


def _features(ids: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The hashed features of each word's history; texts start after two unknown words."""
    one = np.concatenate([[0], ids[:-1]]).astype(np.int64)
    one[starts] = 0
    two = np.concatenate([[0], one[:-1]])
    two[starts] = 0
    pairs = classes[one] * 64 + classes[two]
    hashed = [(x * 2_654_435_761 + salt * 40_503) % (2**32) % (BUCKETS - 1) + 1 for salt, x in enumerate((one, two, pairs), 1)]
    return np.stack(hashed)


def _probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights[features[0]] + weights[features[1]] + weights[features[2]] + weights[0]
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    return logits


def _train(weights: np.ndarray, squares: np.ndarray, features: np.ndarray, target: np.ndarray) -> None:
    """One gradient step with a rate of its own for each weight."""
    error = -_probabilities(weights, features)
    error[np.arange(len(target)), target] += 1
    gradient = np.zeros_like(weights)
    gradient[0] = error.sum(axis=0)
    flat = features.ravel()
    for c in range(weights.shape[1]):
        gradient[:, c] += np.bincount(flat, np.tile(error[:, c], 3), minlength=BUCKETS)
    squares += gradient * gradient
    weights += RATE * gradient / np.sqrt(squares + 1e-6)


def word_classes(followed: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A class for each frequent word, from how often it follows each anchor word.

    Class 0 is that of all other words. The most frequent words are classes of their own.
    """
    classes = np.zeros(len(counts) + 1, np.int64)
    single = min(SINGLE_CLASSES, len(counts))
    classes[1:single + 1] = np.arange(1, single + 1)
    rest = np.arange(single, len(counts))
    if len(rest):
        total = followed[rest].sum(axis=1, keepdims=True)
        profile = np.sqrt((followed[rest] + 0.02) / (total + 0.02 * followed.shape[1]))
        centres = profile[:GROUPED_CLASSES].copy()
        for _ in range(20):
            nearest = (profile @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)
            for c in range(len(centres)):
                inside = nearest == c
                if inside.any():
                    centres[c] = np.average(profile[inside], axis=0, weights=counts[rest[inside]])
        classes[rest + 1] = single + 1 + np.unique(nearest, return_inverse=True)[1]
    return classes


def _batches(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch of texts, end to end, and where each text starts."""
    lengths = batch["ids"].str.len().to_numpy() // 2
    ids = np.frombuffer(b"".join(batch["ids"]), np.uint16).astype(np.int64)
    return ids, np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)


def _summed(rows: DataFrame, work: Callable, schema: str = "at int, value double") -> DataFrame:
    return rows.mapInPandas(work, schema).groupBy("at").agg(F.sum("value").alias("value"))


def _dense(sums: DataFrame, size: int) -> np.ndarray:
    """Sums by place as an array of fixed size."""
    out = np.zeros(size)
    rows = sums.toPandas()
    out[rows["at"].to_numpy(np.int64)] = rows["value"].to_numpy()
    return out


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The end and the most frequent words of ``word`` and ``n``, of equal ones the first.

    Every task would hand over ``limit`` rows of its own, so words too rare to be among them are left
    out first, by a histogram of the counts' magnitudes.
    """
    size = F.floor(F.log2("n") * 16).cast("int")
    seen, least = 0, 0
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        seen, least = seen + r["count"], r["size"]
        if seen >= limit:
            break
    end = F.col("word") == F.lit(END)
    return counts.where(end | (size >= least)).orderBy(~end, F.desc("n"), "word").limit(limit)


def score_texts(documents: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10 probability of every text, learned from those for which ``held_out`` is not true.

    Returns one row per input row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (of these, seen in training), ``train_tokens``, ``base_score`` (by smoothed word counts alone)
    and ``score`` (by the model). NULL is an empty text, which has its end only. Without any training
    text there is nothing to tell words apart by, and both scores are 0.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                             F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        for batch in batches:
            for value in batch["text"]:
                seen.update(words(value))
            seen[END] += len(batch)
            if len(seen) > 400_000:
                yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})
                seen.clear()
        if seen:
            yield pd.DataFrame({"word": list(seen), "n": list(seen.values())})

    counts = texts.where("not held_out").select("text").mapInPandas(counted, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).checkpoint()
    train_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end comes first, so that it always has an id once there is a training text.
    frequent = most_frequent(counts, FREQUENT).toPandas()
    frequency = frequent["n"].to_numpy(np.float64)
    places = spark.sparkContext.broadcast({bytes(word): at for at, word in enumerate(frequent["word"], 1)})

    def encoded(column: pd.Series) -> pd.DataFrame:
        rows = []
        for value in column:
            tokens = [*words(value), END]
            ids = list(map(places.value.get, tokens))
            others = Counter(t for t, at in zip(tokens, ids) if at is None and t != END) if None in ids else {}
            rows.append((np.array([at or 0 for at in ids], np.uint16).tobytes(), b" ".join(others),
                         np.array(list(others.values()), np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["ids", "others", "times"])

    encode = F.pandas_udf(encoded, "ids binary, others binary, times binary")
    table = texts.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), encode("text").alias("e")).select(
        "doc_id", "held_out", "row", "e.*").checkpoint()
    training = table.where("not held_out").select("ids")

    # How often each frequent word follows each of the most frequent ones.
    anchors = min(ANCHORS, len(frequency))

    def following(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(frequency) + 1) * (anchors + 1), np.int64)
        for batch in batches:
            ids, starts = _batches(batch)
            before = np.concatenate([[0], ids[:-1]])
            before[starts] = 0
            near = (before > 0) & (before <= anchors)
            total += np.bincount(ids[near] * (anchors + 1) + before[near], minlength=len(total))
        at = np.flatnonzero(total)
        yield pd.DataFrame({"at": at.astype(np.int32), "value": total[at].astype(np.float64)})

    followed = _dense(_summed(training, following), (len(frequency) + 1) * (anchors + 1)).reshape(-1, anchors + 1)[1:, 1:]
    classes = word_classes(followed, frequency)
    n_classes = int(classes.max()) + 1

    # Each class's mass of smoothed counts; unseen words count among the others.
    mass = np.bincount(classes[1:], frequency + 1, minlength=n_classes)
    mass[0] = train_tokens + distinct - (frequency + 1).sum() + 1
    within = np.concatenate([[0.0], np.log10((frequency + 1) / mass[classes[1:]])])
    start = np.zeros((BUCKETS, n_classes), np.float32)
    start[0] = np.log(mass / mass.sum())
    shipped = spark.sparkContext.broadcast((classes, start))

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, start = shipped.value
        weights, squares, seen = start.copy(), np.full_like(start, 1.0), 0
        for batch in batches:
            ids, starts = _batches(batch)
            features, target = _features(ids, starts, classes), classes[ids]
            for at in range(0, len(ids), STEP_WORDS):
                _train(weights, squares, features[:, at:at + STEP_WORDS], target[at:at + STEP_WORDS])
            seen += len(ids)
        if seen:
            change = (weights - start).ravel().astype(np.float64) * seen
            at = np.flatnonzero(change)
            yield pd.DataFrame({"at": np.append(at, change.size).astype(np.int32), "value": np.append(change[at], float(seen))})

    change = _dense(_summed(training, learned), start.size + 1)
    weights = start + (change[:-1] / max(change[-1], 1)).reshape(start.shape).astype(np.float32)
    model = spark.sparkContext.broadcast((classes, weights, within, np.concatenate([[0.0], np.log10(frequency + 1)])))

    def scored(column: pd.Series) -> pd.DataFrame:
        classes, weights, within, base = model.value
        ids, starts = _batches(pd.DataFrame({"ids": column}))
        features, target, chance = _features(ids, starts, classes), classes[ids], np.zeros(len(ids))
        for at in range(0, len(ids), STEP_WORDS):
            part = slice(at, at + STEP_WORDS)
            own = target[part]
            chance[part] = np.log10(np.maximum(_probabilities(weights, features[:, part])[np.arange(len(own)), own], 1e-30))
        sums = [np.add.reduceat(x, starts) for x in (chance + within[ids], base[ids], (ids > 0).astype(np.int64))]
        return pd.DataFrame({"n_tokens": np.diff(np.append(starts, len(ids))), "n_frequent": sums[2], "model": sums[0], "base": sums[1]})

    # Counts of the words without an id of their own, by a join.
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at:at + 500]
                split = [x.split(b" ") for x in part["others"]]
                yield pd.DataFrame({"row": np.repeat(part["row"].to_numpy(), [len(x) for x in split]), "word": [w for x in split for w in x],
                                    "times": np.frombuffer(b"".join(part["times"]), np.uint32).astype(np.int64)})

    others = table.where("octet_length(times) > 0").select("row", "others", "times").mapInPandas(
        listed, "row long, word binary, times long")
    others = others.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_others"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("others_base"), F.sum("times").alias("others"))

    score = F.pandas_udf(scored, "n_tokens long, n_frequent long, model double, base double")
    rows = table.select("doc_id", "held_out", "row", score("ids").alias("s")).join(others, "row", "left")
    extra = F.coalesce("others_base", F.lit(0.0))
    return rows.select(
        "doc_id", "held_out", "s.n_tokens", (F.col("s.n_frequent") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (F.col("s.base") + extra - F.col("s.n_tokens") * F.lit(float(np.log10(train_tokens + distinct + 1)))).alias("base_score"),
        (F.col("s.model") + extra - F.coalesce("others", F.lit(0)) * F.lit(float(np.log10(mass[0])))).alias("score"))
