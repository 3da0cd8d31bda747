"""Page, vector, licence and sharding operators against brute force or exact round trips."""

import base64
import hashlib
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultcheck.llm.html_text import _Page, common_parts, constant_texts, extract_text, page_text
from vaultcheck.llm.license_scan import MENTION, TEMPLATES, file_licenses, license_texts
from vaultcheck.llm.sharding import assign_shards, lookup_table
from vaultcheck.llm.vector_dedup import grow_forest, leaves_of, near_vectors
from vaultcheck.llm.warc import DICTIONARY_MAGIC, archive_records, read_archives, write_archives

PAGES = "page_id long, url string, html string, payload string"


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x") for row in rows], PAGES)


def test_archives_round_trip(spark, tmp_path):
    html = {i: f"<p>é page {i % 40} " + "words of a page " * (i % 7) for i in range(400)}
    rows = [(i, f"http://a.example/{i}\r\nInjected: 1", text) for i, text in html.items()] + [
        (400, None, None), (401, "http://a.example", ""), (None, None, html[0]), (402, "http://a.example", "x" * 3_000_000), (5, "again", html[5])]
    path = write_archives(archive_records(pages(spark, rows)), str(tmp_path / "archives"), training_bytes=20_000)
    found = read_archives(spark, path, with_payload=True).collect()
    assert len(found) == len(rows) and all(r["intact"] for r in found)
    first = {}
    for i, _, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        first.setdefault(text or "", i)
    texts = {i: (text or "") for i, _, text in rows}
    for r in found:
        text = texts[r["page_id"]]
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert r["payload_bytes"] == len(text.encode())
        response = r["page_id"] == first[text]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if response else ("revisit", first[text]))
        assert r["payload"] == (text.encode() if response else None)
    large = read_archives(spark, write_archives(archive_records(pages(spark, rows), revisit_bytes=10**7), str(tmp_path / "whole")))
    assert {r["record_type"] for r in large.collect()} == {"response"}
    assert read_archives(spark, write_archives(archive_records(pages(spark, [])), str(tmp_path / "none"))).count() == 0


def test_archives_stay_below_their_size(spark, tmp_path):
    rng = np.random.default_rng(4)
    text = lambda i: f"<p>page {i}</p>" + rng.bytes(150_000 if i == 90 else 600).hex()
    rows = [(i, "http://a.example", text(i)) for i in range(1500)]
    records = archive_records(pages(spark, rows)).coalesce(1)
    path = write_archives(records, str(tmp_path / "small"), dictionary_bytes=4_000, training_bytes=30_000, archive_bytes=100_000)
    sizes = [file.stat().st_size for file in (tmp_path / "small").glob("*.warc.zst")]
    assert len(sizes) > 8 and sorted(sizes)[-2] < 110_000 and max(sizes) < 280_000
    found = read_archives(spark, path, with_payload=True).collect()
    assert {r["page_id"]: r["payload"].decode() for r in found} == {i: html for i, _, html in rows} and len(found) == len(rows)
    for file in (tmp_path / "small").glob("*.warc.zst"):
        assert int.from_bytes(file.read_bytes()[:4], "little") == DICTIONARY_MAGIC


def test_page_text_leaves_out_what_is_not_the_article():
    html = ("<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav>Menu</nav>"
            "<div class='ad-box'>Buy</div><main><h1>A &amp;  B</h1><p>One<br>two <b>three<p>Four\n five</p><form><input>Send</form>"
            "<script>var x='</p>';</script><ul><li>six<li>seven</ul><section id=comments><p>First!</p></section></main>"
            "<aside>More</aside><footer>&copy;</footer>")
    assert page_text(html) == "A & B\n\nOne two three\n\nFour five\n\nsix\n\nseven"
    assert page_text(None) == page_text("") == page_text("<nav>x</nav>") == ""
    assert page_text("plain &lt;text") == "plain <text"
    assert page_text("<div>" * 5000 + "deep") == "deep"


def test_layout_classes_do_not_drop_the_article():
    article = "The article's own text, longer than what stands around it."
    for start in ("<div class='content has-sidebar'>", "<article class='post comments-open'>", "<main class='no-sidebar'>",
                  "<article class='widget'>", "<div class='sidebar'><article>", "<div id='notice'>", "<span class='promo'>"):
        assert page_text(f"<body><div class='cookie-banner'>Biscuits?</div>{start}<p>{article}</p>") == article, start
    comments = "<li><article class='comment'><p>I read this and disagree.</p></article></li>" * 9
    assert page_text(f"<main><p>{article}</p><section id='comment-list'><ul>{comments}</ul></section></main>") == article
    assert page_text(f"<p>{article} <span class='share'>Tell others</span></p><div class='site-footer'>Us</div>") == article


def test_forms_and_teasers_do_not_stand_for_the_article():
    article = "The article's own text, longer than what stands around it."
    search = "<form><label>Search all of the pages of this site by word, author, place or date of the event</label><input></form>"
    assert page_text(f"<body><form id='all'><nav>Menu</nav><div><h1>News</h1><p>{article}</p></div></form>") == f"News\n\n{article}"
    assert page_text(f"<body><form><article>{article}</article></form>") == article
    assert page_text(f"<div><p>{article}</p>{search}</div>") == page_text(f"<article><p>{article}</p></article>{search * 3}") == article
    assert page_text("<form>Name<input><button>Send</button></form>") == ""
    teaser = "<article><a href='/next'>Read on</a></article>"
    assert page_text(f"<div><p>{article}</p></div>{teaser}") == f"{article}\n\nRead on"


def test_template_text_goes_only_at_its_place(spark):
    page = lambda n: (f"<body><div><p>We use biscuits</p></div><section><p>article {n} text, longer than notices are</p>"
                      f"{'<p>We use biscuits</p>' if n == 4 else ''}</section></body>")
    rows = [(i, "http://one.example/x", page(i)) for i in range(20)]
    found = {r["page_id"]: r["text"] for r in extract_text(pages(spark, rows)).collect()}
    assert found == {i: f"article {i} text, longer than notices are" + "\n\nWe use biscuits" * (i == 4) for i in range(20)}


@pytest.mark.parametrize("other", [lambda i: "same", lambda i: i if i % 7 else -i, lambda i: 19_999 - i, lambda i: i * 7 % 50])
def test_long_lists_are_aligned_in_little_time(other):
    """Pages of 20,000 entries take seconds; trying all pairs of entries would take hours."""
    entries = lambda text: "<ul>" + "".join(f"<li>{text(i)}</li>" for i in range(20_000)) + "</ul>"
    trees = [_Page(f"<div>Notice</div>{entries(text)}").root for text in (other, lambda i: "same", other)]
    started = time.monotonic()
    same = constant_texts(trees)
    assert time.monotonic() - started < 60
    assert len(same[0]) == len(same[2]) == len({other(i) for i in range(20_000)}) + 1


def test_alignment_of_short_lists_finds_the_longest_common_part():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a, b = (rng.integers(0, 6, rng.integers(1, 9)).tolist() for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = max(longest[i][j] + 3 if x == y else longest[i][j] + 1, longest[i][j + 1], longest[i + 1][j])
        trees = [["ul", str(side), [["#text", str(x), [], 3] for x in side], 3 * len(side) + 1] for side in (a, b)]
        weight, found = common_parts(*trees)
        assert weight == longest[-1][-1] + 1
        assert a == b or all(int(x[1]) in b for x in found)


def test_long_lists_are_aligned_as_exactly_as_short_ones():
    rng = np.random.default_rng(6)
    for size in (4, 40, 400):
        a, b = (rng.integers(0, 6, size).tolist() for _ in range(2))
        best = [0] * (size + 1)
        for x in a:
            above, best = best, [0]
            for j, y in enumerate(b):
                best.append(max(above[j] + (4 if x == y else 2), above[j + 1], best[j]))
        entry = lambda x: ["li", f"li {x}", [["#text", str(x), [], 3]], 4]
        trees = [["ul", str(side), [entry(x) for x in side], 4 * size + 1] for side in (a, b)]
        assert common_parts(*trees)[0] == best[-1] + 1, size


def test_template_text_is_learned_per_host(spark):
    page = lambda n, extra: f"<body><div><p>{extra}</p><p>article {n} text, longer than notices are</p><p>more of {n}</p></div></body>"
    rows = [(i, "http://one.example/x", page(i, "We use biscuits")) for i in range(30)]
    rows += [(100 + i, "http://two.example/x", page(i, "We use biscuits")) for i in range(3)]
    rows += [(200 + i, "http://copies.example/x", page(0, f"stamp {i}")) for i in range(30)] + [(300, None, None), (rows[0])]
    found = {r["page_id"]: r for r in extract_text(pages(spark, rows)).collect()}
    assert all(found[i]["text"] == f"article {i} text, longer than notices are\n\nmore of {i}" for i in range(30))
    assert all(found[100 + i]["text"].startswith("We use biscuits") for i in range(3))
    assert all("article 0 text" in found[200 + i]["text"] for i in range(30))
    assert (found[300]["text"], found[300]["n_chars"]) == ("", 0)
    assert extract_text(pages(spark, [])).count() == 0


def test_short_pages_do_not_hide_the_template(spark):
    page = lambda n: f"<body><div><p>We use biscuits</p><p>article {n} text, longer than notices are</p></div></body>"
    rows = [(i, "http://short.example/x", page(i)) for i in range(9)]
    rows += [(10, "http://short.example/x", None), (11, "http://short.example/x", "<nav>Menu</nav>")]
    found = {r["page_id"]: r["text"] for r in extract_text(pages(spark, rows)).collect()}
    assert all(found[i] == f"article {i} text, longer than notices are" for i in range(9))
    assert found[10] == found[11] == ""


def test_parts_of_a_host_tell_its_template_together(spark, monkeypatch):
    monkeypatch.setattr("vaultcheck.llm.html_text.PAGES_PER_TASK", 10)
    page = lambda n: f"<body><div><p>We use biscuits</p><p>article {n} text, longer than notices are</p></div></body>"
    rows = [(i, "http://copies.example/x", page(i % 40)) for i in range(400)]
    found = {r["page_id"]: r["text"] for r in extract_text(pages(spark, rows)).collect()}
    assert all(found[i] == f"article {i % 40} text, longer than notices are" for i in range(400))


@pytest.mark.parametrize("sample", [300, 6_000])
def test_leaves_stay_small_and_close_vectors_meet(sample):
    rng = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    found = {}
    for total in (6_000, 48_000):
        points = unit(rng.standard_normal((total, 32)))
        away = rng.standard_normal(points.shape)
        away = unit(away - (away * points).sum(axis=1, keepdims=True) * points)
        forest = grow_forest(points[:sample], 0.95, sample / total)
        leaves, others = leaves_of(points, forest), leaves_of(0.95 * points + np.sqrt(1 - 0.95**2) * away, forest)
        assert np.mean([not set(a).isdisjoint(b) for a, b in zip(leaves, others)]) > 0.98
        sizes = np.array(list(Counter(leaf for x in leaves for leaf in x).values()), float)
        found[total] = (sizes**2).sum() / total
    # Eight times the vectors cost each of them little more, as leaves don't grow with the table.
    assert found[48_000] < 3 * found[6_000]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 24))
    points = np.concatenate([centres + 0.12 * rng.standard_normal(centres.shape) for _ in range(12)])
    rows = [(i, v.tolist()) for i, v in enumerate(points)]
    rows += [(1000, rows[3][1]), (1001, rows[3][1]), (1002, None), (1003, []), (1004, [0.0] * 24), (1005, [float("nan")] * 24),
             (1006, [None] + [1.0] * 23), (1007, [1.0, 2.0]), (1008, [2.0, 4.0]), (1009, [v * 1e200 for v in rows[5][1]])]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    usable = [i for i, (_, v) in enumerate(rows) if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([np.array(rows[i][1]) / np.abs(rows[i][1]).max() for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    exact = dict(zip([rows[i][0] for i in usable], linked.sum(axis=1) - 1))
    assert sum(exact.values()) > 1000
    got = sum(found[i]["n_links"] for i in exact)
    assert all(found[i]["n_links"] <= n for i, n in exact.items()) and got >= 0.98 * sum(exact.values())
    assert found[1007]["n_links"] == found[1008]["n_links"] == 1 and found[1008]["component_id"] == 1007
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1002, 1007))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(7)]
    table = lookup_table(names, 5003)
    shares = Counter(table)
    assert max(shares.values()) - min(shares.values()) <= 1
    fewer = lookup_table(names[:-1], 5003)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.1 * len(table)
    with pytest.raises(ValueError):
        lookup_table(names, 5000)
    with pytest.raises(ValueError):
        lookup_table([])


def test_rows_are_placed_by_their_keys(spark):
    rows = spark.range(20_000).withColumn("key", F.when(F.col("id") % 5 > 0, F.col("id")))
    placed = assign_shards(rows, ["key"], ["a", "b", "c"])
    counts = {r["shard"]: r["count"] for r in placed.where("key is not null").groupBy("shard").count().collect()}
    assert sum(counts.values()) == 16_000 and max(counts.values()) < 1.1 * min(counts.values())
    assert placed.where("key is null").select("shard").distinct().count() == 1
    assert placed.count() == 20_000


def test_placing_keeps_columns_of_any_name(spark):
    rows = spark.range(50).selectExpr("id", "id AS _slot", "id AS owner", "id AS _slot_")
    placed = assign_shards(rows, ["_slot"], ["a", "b"])
    assert placed.columns == ["id", "_slot", "owner", "_slot_", "shard"]
    assert placed.where("_slot = id and owner = id and _slot_ = id").count() == 50
    assert assign_shards(rows.limit(0), ["id"], ["a"]).count() == 0


def test_equal_notices_resolve_by_name_and_kept_columns_stay(spark):
    text = "Released under the MIT License.\n\ncode\n\nReleased under the ISC License."
    files = spark.createDataFrame([("a.c", text, 7), ("b.c", "\n\n".join(text.split("\n\n")[::-1]), 8)], "path string, text string, row long")
    found = file_licenses(files, keep=("row",)).collect()
    assert sorted((r["row"], r["license"]) for r in found) == [(7, "ISC"), (8, "ISC")]


def test_licences_are_stated_or_inherited(spark):
    rows = [("p/LICENSE", "Released under the MIT License."), ("p/a/b/code.py", "print()"), ("p/a/own.py", "x\n# Licensed under the Apache License, Version 2.0.\ny"),
            ("p/q/COPYING", "This work is licensed under the GNU General Public License, version 3."), ("p/q/r/deep.py", None),
            ("other/file.py", "the license of this text is not stated, it only mentions a version"), (None, ""), ("top.py", "words " * 50_000), ("p/a/b/code.py", "print()")]
    files = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "license_id long, path string, text string")
    found = {r["license_id"]: (r["license"], r["stated_in"]) for r in file_licenses(files, keep=("license_id",)).collect()}
    assert found == {0: ("MIT", "p/LICENSE"), 1: ("MIT", "p"), 2: ("Apache-2.0", "p/a/own.py"), 3: ("GPL-3.0", "p/q/COPYING"),
                     4: ("GPL-3.0", "p/q"), 5: (None, None), 6: (None, None), 7: (None, None), 8: ("MIT", "p")}
    assert file_licenses(files.limit(0)).count() == 0


def test_licences_are_told_apart_by_name_and_version(spark):
    gnu = """/* Copyright (C) 2020 Somebody
 *
 * This {0} is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {1} Public License as published by
 * the Free Software Foundation, either version {2} of the License, or
 * (at your option) any later version.
 */
int main() {{}}"""
    cases = [(gnu.format("program", "General", 3), "GPL-3.0"), (gnu.format("program", "General", 2), "GPL-2.0"),
             (gnu.format("library", "Lesser General", "2.1"), "LGPL-2.1"), ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
             ("# SPDX-License-Identifier: GPL-2.0", "GPL-2.0"), ("// SPDX-License-Identifier: Made-Up-7", None),
             ("Licensed under the Made Up License", None), ("Released under the MIT License. Then other words follow " * 3, "MIT")]
    rows = [(i, f"{i}/file.c", text) for i, (text, _) in enumerate(cases)]
    texts = license_texts()
    rows += [(100 + i, f"{100 + i}/LICENSE", "Copyright 2020 Somebody\n\n" * (i % 2) + text) for i, (_, text) in enumerate(texts)]
    files = spark.createDataFrame(rows, "license_id long, path string, text string")
    found = {r["license_id"]: r["license"] for r in file_licenses(files, keep=("license_id",)).collect()}
    assert [found[i] for i in range(len(cases))] == [license_ for _, license_ in cases]
    assert [found[100 + i] for i in range(len(texts))] == [name for name, _ in texts]
    assert all(MENTION.search(text) for _, text in TEMPLATES)
