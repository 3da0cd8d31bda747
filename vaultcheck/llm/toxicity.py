"""Toxicity scores from the nearest labelled examples by exact TF-IDF cosine.

A document is compared with labelled examples over the terms that mostly stand in toxic texts: words, and the starts of longer words, so that inflected forms count too. The examples lie in an
inverted index whose postings are cut into blocks with the largest weight of each term. A query
looks at the blocks that could hold a near example first and leaves out those whose bound stays
below the nearest ones found, so the result is that of a full comparison. The neighbours vote with
their cosines, drawn towards the share of toxic examples where they are few or far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import words

# Bounds of the model, which is sent to every task: labelled examples and terms compared.
EXAMPLES = 20_000
TERMS = 4_096
STARTS = (4, 5, 6, 7)
CHANCE_TERMS = 3
# Least share of toxic texts among the examples that hold a term.
LEANING = 0.5
NEIGHBOURS = 15
BLOCK = 64
PRIOR_VOTES = 0.5
PUNCTUATION = b".,;:!?\"'()[]{}<>*_-"


def word_terms(word: bytes) -> list[str]:
    """A word without its punctuation, and the starts of longer words."""
    text = word.strip(PUNCTUATION).decode()
    return [text, *(text[:n] + "*" for n in STARTS if len(text) > n)] if text else []


class Terms:
    """The terms that examples are compared by, with their places in a vector."""

    def __init__(self, terms: list[str]):
        self.places = {term: at for at, term in enumerate(terms)}
        self._of_word: dict[bytes, tuple[int, ...]] = {}

    def __len__(self) -> int:
        return len(self.places)

    def __getstate__(self) -> list[str]:
        return list(self.places)

    def __setstate__(self, terms: list[str]) -> None:
        self.__init__(terms)

    def counts(self, text: str | None) -> Counter:
        """How often each term stands in a text, by place."""
        counts: Counter = Counter()
        known = self._of_word
        for word, n in Counter(words(text)).items():
            places = known.get(word)
            if places is None:
                if len(known) >= 300_000:
                    known.clear()
                places = known[word] = tuple(self.places[t] for t in word_terms(word) if t in self.places)
            for place in places:
                counts[place] += n
        return counts


class ExampleIndex:
    """Labelled examples as sparse unit vectors, searched by block maxima."""

    def __init__(self, examples: list[tuple[int, int, dict[int, float]]], terms: int):
        """``examples``: id, label and weight of each term. Equal vectors lie next to each other."""
        examples = sorted(examples, key=lambda e: (sorted(e[2].items(), key=lambda x: -x[1]), e[0]))
        self.ids = np.array([e[0] for e in examples], np.int64)
        self.labels = np.array([e[1] for e in examples], np.float64)
        postings: list[list[tuple[int, float]]] = [[] for _ in range(terms)]
        for at, (_, _, vector) in enumerate(examples):
            for term, weight in vector.items():
                postings[term].append((at, weight))
        self.places = [np.array([at for at, _ in p], np.int64) for p in postings]
        self.weights = [np.array([w for _, w in p]) for p in postings]
        self.bounds = np.zeros((terms, len(examples) // BLOCK + 1))
        for term, (places, weights) in enumerate(zip(self.places, self.weights)):
            np.maximum.at(self.bounds[term], places // BLOCK, weights)

    def _cosines(self, query: dict[int, float], blocks: np.ndarray) -> np.ndarray:
        chosen = np.zeros(self.bounds.shape[1], bool)
        chosen[blocks] = True
        cosines = np.zeros(len(self.ids))
        for term, weight in query.items():
            places = self.places[term]
            inside = chosen[places // BLOCK]
            cosines[places[inside]] += weight * self.weights[term][inside]
        return cosines

    def nearest(self, query: dict[int, float], count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the nearest examples that share a term; of equal ones the smaller ids."""
        bounds = sum(weight * self.bounds[term] for term, weight in query.items())
        order = np.argsort(-bounds, kind="stable")
        cosines = self._cosines(query, order[:2])
        least = np.partition(cosines, -count)[-count] if len(cosines) >= count else 0.0
        more = order[2:][bounds[order[2:]] >= max(least, 1e-12) - 1e-9]
        if len(more):
            cosines += self._cosines(query, more)
        found = np.flatnonzero(cosines > 0)
        found = found[np.lexsort((self.ids[found], -cosines[found].round(12)))][:count]
        return found, cosines[found]


def is_held_out(doc_id: str | Column, parts: int = 5, part: int = 0) -> Column:
    """Whether a row is kept from training; rows without an id are not."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def _term_counts(texts: DataFrame, only: Terms | None = None) -> DataFrame:
    """Documents per term and label, as ``term``, ``toxic`` and ``n``, of a table of texts and labels."""
    shipped = texts.sparkSession.sparkContext.broadcast(only)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        rows = lambda: pd.DataFrame([(str(t), y, n) for (t, y), n in seen.items()], columns=["term", "toxic", "n"])
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                terms = shipped.value.counts(text) if shipped.value is not None else {t for w in set(words(text)) for t in word_terms(w)}
                seen.update((t, toxic) for t in terms)
            if len(seen) > 500_000:
                yield rows()
                seen.clear()
        yield rows()

    return texts.mapInPandas(counted, "term string, toxic int, n long").groupBy("term", "toxic").agg(F.sum("n").alias("n"))


def _vector(text: str | None, terms: Terms, idf: np.ndarray) -> dict[int, float]:
    """A text's TF-IDF weights by place, of length 1; none if no term stands in it."""
    vector = {at: (1 + math.log(n)) * float(idf[at]) for at, n in terms.counts(text).items()}
    length = math.sqrt(sum(w * w for w in vector.values()))
    return {at: vector[at] / length for at in sorted(vector)}


def score_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   label: str = "toxic", examples: int = EXAMPLES, with_rows: bool = False) -> DataFrame:
    """A toxicity score for every document.

    Returns one row per input row: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted``
    (1 from a score of 0.5) and ``evidence``, the nearest three examples with cosine and label.
    Examples are at most ``examples`` labelled rows, chosen by a hash of their ids, never those
    held out. Document frequencies cover all documents. Texts that share no telling term with an
    example, NULL and empty ones included, get the share of toxic examples among their like.
    Labels that are NULL or contradict each other are no examples. ``with_rows`` adds each input row
    as the struct ``document``, so that filtering by score needs no join.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    chosen = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("toxic")).where(
        F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~is_held_out("doc_id"))
    chosen = chosen.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where(
        "toxic = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples).select("doc_id", "toxic")
    # At most ``examples`` rows, whatever the size of the labels.
    learned = texts.join(F.broadcast(chosen), "doc_id").checkpoint()

    totals = {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}
    toxic, other = totals.get(1, 0), totals.get(0, 0)
    counts = _term_counts(learned).groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("t"), F.sum("n").alias("n"))
    all_ = toxic + other
    # How unlikely a term's toxic share is by chance, as a logarithm; terms enter where fewer than
    # CHANCE_TERMS of all that were tested would get as far.
    counts = counts.where("n >= 3").checkpoint()
    base = min(max(toxic / max(all_, 1), 1e-9), 1 - 1e-9)
    t, n = F.col("t"), F.col("n")
    surprise = t * F.log(F.greatest(t / n, F.lit(1e-9)) / base) + (n - t) * F.log(F.greatest((n - t) / n, F.lit(1e-9)) / (1 - base))
    telling = counts.where(t >= LEANING * n).withColumn("surprise", surprise).where(
        F.col("surprise") >= math.log(max(counts.count(), 1) / CHANCE_TERMS))
    terms = Terms([r["term"] for r in telling.orderBy(F.desc("surprise"), "term").limit(TERMS).collect()])

    frequency = np.zeros(len(terms))
    for r in _term_counts(texts.withColumn("toxic", F.lit(0)), terms).collect():
        frequency[int(r["term"])] = r["n"]
    idf = np.log((documents.count() + 1) / (frequency + 1)) + 1

    vectors = [(r["doc_id"], r["toxic"], dict(zip(r["terms"], r["weights"]))) for r in _vectors(learned, terms, idf).collect()]
    # Without any example, texts count as harmless.
    share = (toxic + 0.5) / (all_ + 2)
    unlike = [y for _, y, v in vectors if not v]
    model = spark.sparkContext.broadcast((terms, idf, ExampleIndex([e for e in vectors if e[2]], len(terms)), share,
                                          (sum(unlike) + share) / (len(unlike) + 1)))

    def scored(column: pd.Series) -> pd.DataFrame:
        terms, idf, index, share, without = model.value
        out = []
        for text in column:
            query = _vector(text, terms, idf)
            found, cosines = index.nearest(query) if query and len(index.ids) else (np.array([], int), np.array([]))
            votes = cosines / (1.05 - np.minimum(cosines, 1))
            score = (votes @ index.labels[found] + PRIOR_VOTES * share) / (votes.sum() + PRIOR_VOTES) if len(found) else without
            out.append((float(score), [(int(index.ids[i]), float(c), int(index.labels[i])) for i, c in zip(found[:3], cosines)]))
        return pd.DataFrame(out, columns=["score", "evidence"])

    udf = F.pandas_udf(scored, "score double, evidence array<struct<doc_id:bigint,cosine:double,toxic:int>>")
    row = [F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document")] if with_rows else []
    return documents.select(F.col(doc_id).alias("doc_id"), is_held_out(doc_id).alias("held_out"), udf(text).alias("s"), *row).select(
        "doc_id", "held_out", "s.score", (F.col("s.score") >= 0.5).cast("int").alias("predicted"), "s.evidence",
        *["document"] * with_rows)


def _vectors(texts: DataFrame, terms: Terms, idf: np.ndarray) -> DataFrame:
    """The examples' vectors, which hold telling terms only."""
    shipped = texts.sparkSession.sparkContext.broadcast((terms, idf))

    def weighed(column: pd.Series) -> pd.DataFrame:
        vectors = [_vector(text, *shipped.value) for text in column]
        return pd.DataFrame({"terms": [list(v) for v in vectors], "weights": [[float(w) for w in v.values()] for v in vectors]})

    udf = F.pandas_udf(weighed, "terms array<int>, weights array<double>")
    return texts.select("doc_id", "toxic", udf("text").alias("v")).select("doc_id", "toxic", "v.terms", "v.weights")
