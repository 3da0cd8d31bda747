"""Inner-product search, spelling variants and the hash manifest against brute force."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultcheck.llm.inner_product_search import top_products
from vaultcheck.llm.manifest import verify_manifest, write_manifest
from vaultcheck.llm.spelling import WordIndex, spelling_variants, text_words

VECTORS = "vec_id long, embedding array<double>, block string, rank int, number string"


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "x", 0, "y") for row in rows], VECTORS)


def largest_products(rows, asked, k):
    usable = lambda v: v and all(x is not None and math.isfinite(x) for x in v)
    whole = {(i, tuple(math.floor(1024 * x) for x in v)) for i, v in rows if i is not None and usable(v)}
    out = []
    for i, v in asked:
        if i is not None and usable(v):
            q = [math.floor(1024 * x) for x in v]
            found = sorted((-sum(a * b for a, b in zip(q, w)), j) for j, w in whole if j != i and len(w) == len(q))[:k]
            out += [(i, place, j, -score) for place, (score, j) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [40, 8192])
def test_largest_inner_products_equal_brute_force(spark, block):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((300, 8)) * rng.exponential(2, (300, 1))
    rows = [(i, points[i].tolist()) for i in range(300)]
    rows += [(1000 + i, points[7].tolist()) for i in range(60)]                      # equal vectors
    rows += [rows[3], rows[3], (5, points[9].tolist()), (None, points[1].tolist())]  # repeated rows and ids
    rows += [(2000, None), (2001, []), (2002, [0.0] * 8), (2003, [math.nan] * 8), (2004, [None] + [1.0] * 7),
             (2005, [math.inf] * 8), (2006, [1.0, 2.0]), (2007, [3.0, 1.0])]         # odd vectors and another size
    asked = rows[::7] + rows[-12:]
    found = top_products(vectors(spark, rows), vectors(spark, asked), k=5, block=block).collect()
    assert sorted(map(tuple, found)) == largest_products(rows, asked, 5)


def test_inner_products_of_few_or_no_vectors(spark):
    assert top_products(vectors(spark, []), vectors(spark, [])).count() == 0
    assert top_products(vectors(spark, []), vectors(spark, [(1, [1.0])])).count() == 0
    one = vectors(spark, [(1, [1.0]), (2, [-2.0])])
    assert sorted(map(tuple, top_products(one, one).collect())) == [(1, 1, 2, -2 * 1024**2), (2, 1, 1, -2 * 1024**2)]


def neighbours(words):
    letters, known, out = {c for w in words for c in w}, set(words), {}
    for w in words:
        near = {w[:i] + w[i + 1:] for i in range(len(w))}
        near |= {w[:i] + c + w[i + 1:] for i in range(len(w)) for c in letters}
        near |= {w[:i] + c + w[i:] for i in range(len(w) + 1) for c in letters}
        out[w] = (near - {w}) & known
    return out


def test_word_index_finds_each_near_word_once():
    random.seed(2)
    words = sorted({"".join(random.choices("abé\U0001F600", k=random.randint(4, 8))) for _ in range(700)}
                   | {"a" * n for n in range(4, 40)} | {"ab" * n for n in range(2, 20)})
    found = {w: [] for w in words}
    for text, back in ((words, 1), ([w[::-1] for w in words], -1)):
        asked, held = WordIndex(text).near(text, [(len(w) + (back < 0)) // 2 for w in words])
        for i, j in zip(asked, held):
            half = len(words[i]) // 2
            if back > 0 or words[i][:half] != words[j][:half]:
                found[words[i]].append(words[j])
    assert {w: sorted(near) for w, near in found.items()} == {w: sorted(near) for w, near in neighbours(words).items()}


@pytest.mark.parametrize("block", [30, 20_000])
def test_spelling_variants_equal_brute_force(spark, block):
    random.seed(3)
    # Made-up words over few letters, so that many are near each other.
    counts = {"".join(random.choices("abc", k=random.randint(3, 7))): int(random.paretovariate(0.6)) for _ in range(400)}
    counts |= {"x" * 3000: 3, "x" * 2999: 9}
    rows = [(w, "y", 1) for w, n in counts.items() for _ in range(min(n, 60))] + [(None, "y", 1), ("", "y", 1)]
    kept = {w: min(n, 60) for w, n in counts.items() if len(w) >= 5 and min(n, 60) >= 3}
    near = neighbours([w for w in kept if len(w) < 100]) | {"x" * 3000: {"x" * 2999}, "x" * 2999: {"x" * 3000}}
    form = {}
    for w in kept:
        best = min(near[w], key=lambda x: (-kept[x], x), default=None)
        form[w] = best if best and kept[best] >= 2 * kept[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    found = spelling_variants(spark.createDataFrame(rows, "word string, near string, n int"), block=block).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == {
        w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert any(form[form[w]] for w in kept if form[w]) and len(found) == len(kept)


def test_words_of_texts(spark):
    texts = spark.createDataFrame([(1, "Été ÉTÉ, it's x2y × Œuvre"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in text_words(texts).collect()] == [
        (1, w) for w in ("Été", "ÉtÉ", "it", "s", "x", "y", "×", "uvre")]
    assert spelling_variants(text_words(texts.where("doc_id > 1"))).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(text_words(texts), ratio=1)


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def proofs(rows):
    """Rows are (id, group, text, arrived); every one is followed to the root by hand."""
    first = lambda x: (x is not None, x if x is not None else 0)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf_of(row[:3]), leaf_of((*row[:2], row[3]))))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [sorted(groups[g], key=lambda r: (first(r[0]), r[1])) for g in names]
    built = [levels_of([r[1] for r in tree]) for tree in trees]
    top = levels_of([levels[-1][0] for levels in built])
    out = []
    for place, (tree, levels) in enumerate(zip(trees, built)):
        for i, (key, leaf, folded) in enumerate(tree):
            siblings = []
            for nodes, at in [(x, i // 3**n) for n, x in enumerate(levels[:-1])] + [(x, place // 3**n) for n, x in enumerate(top[:-1])]:
                run, own = nodes[at // 3 * 3:at // 3 * 3 + 3], at % 3
                siblings += run[:own] + run[own + 1:]
                folded = digest(*run[:own], folded, *run[own + 1:])
            out.append((key, leaf, levels[-1][0], top[-1][0], digest(*siblings), folded, folded == top[-1][0]))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_proofs_equal_hand_made_trees(spark, tmp_path, levels):
    # Texts that arrive changed are made up for the test.
    rows = [(i, ("a", "b", None, "é", "")[min(i % 7, 4)], f"text {i}\n", f"text {i}" if i % 3 else f"text {i}\n") for i in range(150)]
    rows += [(None, "a", None, None), (None, "a", "x", "x"), (3, "b", None, ""), (3, "b", None, None), (3, "b", None, None),
             (900, "alone", "x" * 200_000, "x" * 200_000)]
    table = spark.createDataFrame(rows, "key long, kind string, text string, arrived string").selectExpr(
        "*", "1 AS tree", "'x' AS hash", "2 AS size", "3 AS number")
    path = str(tmp_path / "manifest")
    write_manifest(table, path, ["key", "kind", "text"], "key", "kind", {"text": "arrived"}, levels)
    assert sorted(map(tuple, verify_manifest(spark, path).collect()), key=str) == proofs(rows)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_manifest_of_few_rows(spark, tmp_path, count):
    table = spark.range(count).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"))
    write_manifest(table, str(tmp_path / "few"), ["doc_id", "source"])
    found = verify_manifest(spark, str(tmp_path / "few")).collect()
    assert len(found) == count and all(r["verified"] and r["root"] == r["subroot"] for r in found)
