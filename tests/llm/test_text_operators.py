"""Text operators against brute force, on small rows that the tests make up."""

import gc
import json
import math
import os
import pickle
import random
import re
import weakref
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from vaultcheck.llm.bpe import ByteBpe, TokenizerFile, encode_texts
from vaultcheck.llm.components import connected_components
from vaultcheck.llm.decontamination import benchmark_hits
from vaultcheck.llm.language_model import score_texts
from vaultcheck.llm.near_dedup import near_duplicates
from vaultcheck.llm.toxicity import is_held_out, score_toxicity
from vaultcheck.llm.words import word_hashes, words

# "hashes" and "s" are names that the operators use inside; they must not clash.
DOCUMENTS = "doc_id long, text string, hashes string, s int"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "x", 1) for i, text in rows], DOCUMENTS)


def made_up_text(rng, length, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(length))


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_are_split_at_ascii_white_space_only():
    text = "Ab c \x1cÉ\tD\n\n x"
    assert [w.decode() for w in words(text)] == ["ab c", "\x1cÉ", "d", "x"]
    hashes = word_hashes("a b a ab")
    assert hashes[0] == hashes[2] and len(set(hashes.tolist())) == 3
    assert len(word_hashes(None)) == len(word_hashes(" \n")) == 0


def test_encoding_equals_the_tokenizer_library(tokenizer_file):
    tokenizers = pytest.importorskip("tokenizers")
    theirs = tokenizers.Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        ours = ByteBpe(file.read())
    rng = random.Random(3)
    pieces = ["a", "the", "ing", " ", "  ", "\n", "é", "\x1c", "\x85", "\xa0", "😀", "中", "12", "½", "'s", "'", "<|endoftext|>", "́", "====", "A"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(15))) for _ in range(3000)] + ["", "a" * 5000, "the" * 900, " " * 999]
    for text in texts:
        packed = ours.encode(text)
        expected = theirs.encode(text, add_special_tokens=False).ids
        assert memoryview(packed).cast("I").tolist() == expected
        assert ours.decode(packed) == theirs.decode(expected, skip_special_tokens=False) == text


def test_unmergeable_entry_is_never_used():
    # Made-up vocabulary: "ab" is learned before "bc", so "abc" never holds "bc".
    spec = {"model": {"vocab": {"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4}, "merges": [["a", "b"], ["b", "c"]]}}
    model = ByteBpe(json.dumps(spec))
    assert model.encode_word(b"abc") == [3, 2]
    assert model.encode_word(b"bcab") == [4, 3]


def test_tokenizer_is_built_once_and_goes_with_its_file(tokenizer_file):
    with open(tokenizer_file, encoding="utf-8") as file:
        shipped = pickle.loads(pickle.dumps(TokenizerFile(file.read())))
    assert shipped.model is shipped.model
    kept = weakref.ref(shipped.model)
    del shipped
    gc.collect()
    assert kept() is None


def test_what_the_tokenizer_remembers_is_bounded(tokenizer_file, monkeypatch):
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    free, bounded = ByteBpe(spec), ByteBpe(spec)
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefghij", k=30)) for _ in range(200)]
    expected = [free.encode(text) for text in texts]
    monkeypatch.setattr("vaultcheck.llm.bpe.CACHED_PAIRS", 50)
    assert [bounded.encode(text) for text in texts] == expected
    assert len(bounded._fits) <= 50 < len(free._fits)


def test_encoded_rows_keep_their_columns(spark, tokenizer_file):
    rows = encode_texts(documents(spark, [(1, None), (1, ""), (None, "a b")]), tokenizer_file).collect()
    assert sorted((r["n_tokens"], r["s"]) for r in rows) == [(0, 1), (0, 1), (2, 1)]
    assert encode_texts(documents(spark, []), tokenizer_file).count() == 0


def test_components_of_random_graphs(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 460)] + [(None, 1), (7, None)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {x: x for a, b in links for x in (a, b) if None not in (a, b) and a != b}
    for _ in group:
        for a, b in links:
            if a in group and b in group and a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert found == group


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    width = min(5, len(found))
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if found else set()


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(8)
    rows = [(0, None), (1, ""), (2, "one two"), (3, "ONE  two"), (4, "one two three"), (5, made_up_text(rng, 30_000))]
    for start in range(10, 60, 10):
        original = made_up_text(rng, 200).split()
        rows.append((start, " ".join(original)))
        for copy in range(1, 10):
            changed = list(original)
            for _ in range(rng.randrange(6)):
                changed[rng.randrange(200)] = "changed"
            rows.append((start + copy, " ".join(changed)))
    rows += [rows[10], (None, "one two"), (None, "alone here")]
    sets = {i: shingles(text) for i, text in rows if i is not None}
    group = {i: i for i in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == group
    assert {(r["n_shingles"], r["component_id"]) for r in found if r["doc_id"] is None} == {(1, 2), (1, None)}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) and r["n_shingles"] == len(sets[r["doc_id"]])
               for r in found if r["doc_id"] is not None)


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """A group cut into many blocks is joined as one, through an original that links them all."""
    monkeypatch.setattr("vaultcheck.llm.near_dedup.BLOCK_DOCUMENTS", 5)
    original = [f"w{i}" for i in range(200)]
    rows = [(100, " ".join(original))]
    for copy in range(40):
        rows.append((copy, " ".join("new" if i in (copy, copy + 50, copy + 100) else w for i, w in enumerate(original))))
    found = near_duplicates(documents(spark, rows)).collect()
    assert {r["component_id"] for r in found} == {0}
    assert near_duplicates(documents(spark, [])).count() == 0


def test_benchmark_hits_equal_brute_force(spark):
    rng = random.Random(4)
    items = [(i, made_up_text(rng, rng.choice([2, 3, 8, 13, 14, 40]))) for i in range(12)] + [(12, None), (13, "..."), (3, "again and again"), (None, "no id here")]
    rows = [(0, None), (1, ""), (2, "AGAIN, and again and again"), (3, "no id here"), (4, made_up_text(rng, 20_000, 9999))]
    for i in range(10, 60):
        passage = (items[i % 12][1] or "").split()
        cut = passage[rng.randrange(3):] if i % 3 else passage
        rows.append((i, f"{made_up_text(rng, rng.randrange(60))} {' '.join(cut).upper()}; {made_up_text(rng, rng.randrange(300))}"))
    rows.append(rows[20])
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = defaultdict(set)
    for i, text in items:
        found = split(text)
        size = min(13, len(found))
        for at in range(len(found) - size + 1) if size else ():
            windows[tuple(found[at:at + size])].add(i)
    expected = []
    for i, text in rows:
        found, hit, ids = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if window := windows.get(tuple(found[at:at + size])):
                    hit |= set(range(at, at + size))
                    ids |= {str(x) for x in window if x is not None}
        expected.append((i, len(found), len(hit), sorted(ids), bool(hit) and 20 * len(hit) >= len(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    result = benchmark_hits(documents(spark, rows), benchmark).collect()
    assert sorted(map(tuple, result)) == sorted(expected)
    assert not benchmark_hits(documents(spark, rows), benchmark.limit(0)).where("n_hit > 0 or contaminated").count()
    assert benchmark_hits(documents(spark, []), benchmark).count() == 0


def test_toxicity_finds_held_out_texts(spark):
    rng = random.Random(6)
    insults = ["grumblehead", "snorkface", "blatherpot", "wibbleface"]  # made up for this test
    rows, labels = [(0, None), (0, "text of a repeated id"), (None, "no id")], [(0, 1), (None, 1), (5, None)]
    for i in range(1, 600):
        toxic = i % 5 == 0
        rows.append((i, " ".join(made_up_text(rng, 60).split() + rng.sample(insults, 3) * toxic)))
        labels.append((i, int(toxic)))
    found = score_toxicity(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in found)
    held_out = [r for r in found if r["held_out"]]
    assert len(held_out) > 80 and all(r["predicted"] == (r["doc_id"] % 5 == 0) for r in held_out if r["doc_id"])
    assert not {e["doc_id"] for r in found for e in r["evidence"]} & {r["doc_id"] for r in held_out}
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(documents(spark, rows), none).where("predicted = 1").count() == 0
    assert score_toxicity(documents(spark, []), none).count() == 0


def test_language_model_beats_word_counts(spark):
    rng = random.Random(2)
    # Two made-up languages: a word tells which one the next word is from.
    rows = [(i, " ".join(f"{'xy'[i % 2]}{min(int(rng.expovariate(0.05)), 150)}" for _ in range(150))) for i in range(300)] + [(None, "x1"), (301, None)]
    found = score_texts(documents(spark, rows), is_held_out("doc_id", 7, 2)).collect()
    text = defaultdict(list)
    for i, value in rows:
        text[i].append(value)
    held = {r["doc_id"]: r["held_out"] for r in found}
    counts = Counter(w for i, value in rows if not held[i] for w in [*words(value), b" "])
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        tokens = [*words(text[r["doc_id"]][0]), b" "]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r["base_score"] == pytest.approx(base)
    unseen = [r for r in found if r["held_out"]]
    assert unseen and sum(r["score"] for r in unseen) > sum(r["base_score"] for r in unseen) * 0.95
    untrained = score_texts(documents(spark, rows), F.lit(True)).collect()
    assert {(r["base_score"], r["score"], r["n_known"]) for r in untrained} == {(0.0, 0.0, 0)}
