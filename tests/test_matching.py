"""Row pairs, column matches and view texts against brute force."""

import datetime as dt
import random
import re
from functools import cache

import pytest

from vaultcheck.jobs.catalog import view_change_kinds as changed_views
from vaultcheck.operators.column_match import best_matches, column_overlaps
from vaultcheck.operators.row_pairs import pair_rows
from vaultcheck.operators.views import view_change_kinds

COLUMNS = ["first", "last", "born", "city", "day"]
IDENTITY = ["first", "last", "born"]


def may_pair(a, b):
    return sum(x is not None and x == y for x, y in zip(a[:3], b[:3])) >= 2


def best_score(source, target):
    """The most equal columns that any pairing of two short lists has."""
    @cache
    def best(i, free):
        if i == len(source):
            return 0
        out = best(i + 1, free)
        for j in free:
            if may_pair(source[i], target[j]):
                out = max(out, sum(x == y for x, y in zip(source[i], target[j])) + best(i + 1, free - {j}))
        return out
    return best(0, frozenset(range(len(target))))


def strangers(rnd):
    """Made-up rows over so few names and days that nearly all of them may pair."""
    return [(rnd.choice(["Ann", "Bo", None]), rnd.choice(["Lee", "Roy"]), dt.date(1990, 1, rnd.randint(1, 2)),
             rnd.choice(["x", "y", None]), dt.date(2024, 1, rnd.randint(1, 5))) for _ in range(9)]


def patients(rnd):
    """Made-up visits of four persons, some with one detail changed."""
    out = []
    for _ in range(9):
        n = rnd.randint(0, 3)
        row = [("Ann", "Bo", "Cy", "Di")[n], ("Lee", "Roy", "Lee", "May")[n], dt.date(1990, 1, n // 2 + 1), "xy"[n % 2], dt.date(2024, 1, rnd.randint(1, 5))]
        if rnd.random() < 0.5:
            row[rnd.randint(0, 3)] = None
        out.append(tuple(row))
    return out


# Taking the most similar rows first gives half of the best score at worst, and nearly all of it where names tell persons apart.
@pytest.mark.parametrize("draw, seed, group_rows, share", [
    (patients, 1, 50_000, 0.9), (patients, 2, 50_000, 0.9), (strangers, 3, 50_000, 0.5), (strangers, 4, 2, 0.5)])
def test_pairs_are_whole_and_nearly_the_best(spark, draw, seed, group_rows, share):
    rnd = random.Random(seed)
    source, target = draw(rnd), draw(rnd)
    source, target = [r for r in source if r not in target], [r for r in target if r not in source]
    rows = [(*r, side, rows.count(r)) for side, rows in ((True, source), (False, target)) for r in dict.fromkeys(rows)]
    found = pair_rows(spark.createDataFrame(rows, "first string, last string, born date, city string, day date, is_source boolean, n int"),
                      COLUMNS, IDENTITY, 2, group_rows).collect()
    left = [list(source), list(target)]
    score = 0
    for row in found:
        a, b = tuple(row["source_row"]), tuple(row["target_row"])
        left[0].remove(a)
        left[1].remove(b)
        assert may_pair(a, b) and row["changed_columns"] == sorted(c for c, x, y in zip(COLUMNS, a, b) if x != y) != []
        score += sum(x == y for x, y in zip(a, b))
    assert not any(may_pair(a, b) for a in left[0] for b in left[1])
    assert score >= share * best_score(tuple(source), tuple(target))


def test_no_leftovers_give_no_pairs(spark):
    empty = spark.createDataFrame([], "first string, last string, born date, city string, day date, is_source boolean, n int")
    assert pair_rows(empty, COLUMNS, IDENTITY, 2).count() == 0


def test_column_overlaps_equal_brute_force(spark):
    a = spark.createDataFrame([(1, "x", dt.datetime(2024, 1, 1, 5), None), (2, "X", dt.datetime(2024, 1, 2), None), (2, None, None, None)],
                              "id bigint, `a b` string, at timestamp_ntz, nothing string")
    b = spark.createDataFrame([(2, "x", dt.date(2024, 1, 1), 1), (3, "x", dt.date(2024, 1, 3), 2)], "key bigint, name string, day date, small int")
    found = {tuple(r)[:2]: r["overlap"] for r in column_overlaps(a, b.union(b)).collect()}
    assert found == {("id", "key"): 1 / 3, ("a b", "name"): 1 / 2, ("at", "day"): 1 / 3}
    pairs = spark.createDataFrame([("a", "x", 0.5), ("a", "y", 0.5), ("b", "y", 0.4), ("c", "z", 0.1)], "source_column string, target_column string, overlap double")
    assert {tuple(r)[:2] for r in best_matches(pairs).collect()} == {("a", "x"), ("a", "y"), ("c", "z")}


def without_layout(text):
    """The same reading of a view's text, character by character."""
    parts, at = [], 0
    while at < len(text):
        if text[at] in "'\"`":
            end = text.find(text[at], at + 1)
            end = len(text) if end < 0 else end + 1
            parts.append((text[at:end], False))
        elif text.startswith("--", at) or text.startswith("/*", at):
            mark = "\n" if text[at] == "-" else "*/"
            end = text.find(mark, at + 2)
            end = len(text) if end < 0 else end + len(mark)
            parts.append((" ", True))
        else:
            end = at + 1
            parts.append((text[at].lower(), text[at].isspace()))
        at = end
    out = ""
    for i, (part, space) in enumerate(parts):
        if not space:
            if i and parts[i - 1][1] and re.match(r"\w", part) and re.search(r"\w$", out):
                out += " "
            out += part
    return out


def test_view_change_kinds_equal_a_plain_reading(spark, odd_dir):
    rnd = random.Random(4)
    pieces = ["a", "B", "b", "1", "_", " ", "\n", "\t", " ", "'", "'x  Y'", '"', "`", "--", "-", "/", "/*", "*/", "*", ",", "(", "É"]
    texts = ["".join(rnd.choices(pieces, k=rnd.randint(0, 12))) for _ in range(1500)]
    pairs = list(zip(texts, texts[1:])) + [(t, t.replace(" ", "\n  ").swapcase()) for t in texts] + [
        ("select a from t" + " /* c */" * 3000, "SELECT a\nFROM t"), ("a--x\nb", "a b"), ("a'--'b", "a '--' B"), (" ", ""), (None, "a")]
    rows = [(env, f"v{i}", text) for i, pair in enumerate(pairs) for env, text in zip(("uat", "prod"), pair)]
    found = {r["view_name"]: r["kind"] for r in view_change_kinds(spark.createDataFrame(
        rows, "env string, table_name string, view_definition string")).collect()}
    expected = {f"v{i}": "layout" if None not in (a, b) and without_layout(a) == without_layout(b) else "content"
                for i, (a, b) in enumerate(pairs) if a != b}
    wrong = {k: pairs[int(k[1:])] for k in expected if found.get(k) != expected[k]}
    assert not wrong and found.keys() == expected.keys()
    assert {r["kind"] for r in changed_views(spark, odd_dir).collect()} <= {"layout", "content"}
