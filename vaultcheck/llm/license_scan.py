"""Licences of files, from their own notices or the nearest directory that states one.

The lines, sentences and paragraphs of a file that speak of a licence are compared with common notices
by TF-IDF cosine, the whole of a licence file with the licences' texts. Notices differ by little more than
a name or a version, so those of the template must stand in the notice too. A file without a notice of its own takes the licence of the nearest directory above it
whose licence file states one.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import words

# Licences whose texts are in the folder license_texts.
TEXTS = ["Apache-2.0", "Artistic-1.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0", "GPL-2.0",
         "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0", "Unlicense", "Zlib"]
GNU = [("GPL", "General", ("1", "2", "3")), ("LGPL", "Library General", ("2",)), ("LGPL", "Lesser General", ("2.1", "3")),
       ("AGPL", "Affero General", ("3",))]
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NAMED = {"Apache-2.0": "Apache License, Version 2.0", "Artistic-2.0": "Artistic License 2.0", "BSD-2-Clause": "BSD 2-Clause License",
         "BSD-3-Clause": "BSD 3-Clause License", "BSL-1.0": "Boost Software License, Version 1.0", "EPL-1.0": "Eclipse Public License v1.0",
         "EPL-2.0": "Eclipse Public License v2.0", "ISC": "ISC License", "MIT": "MIT License", "MPL-1.1": "Mozilla Public License, version 1.1",
         "MPL-2.0": "Mozilla Public License, version 2.0", "Zlib": "zlib License"}


def _notices() -> list[tuple[str, str]]:
    """Notices by which files refer to common licences, their titles, and the opening grants of the short ones."""
    out = [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
        ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
        ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright to this work to the public domain under CC0 1.0"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
        ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ]
    ids = {*TEXTS, *NAMED}
    for short, name, versions in GNU:
        for version in versions:
            id_ = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            ids |= {id_}
            title = f"GNU {name} Public License"
            change = "you can redistribute it and/or modify it under the terms of the"
            out += [(id_, text) for text in (
                f"{title}, version {version}", f"This work is licensed under the {title}, version {version}",
                f"Licensed under the {title} v{version}", f"Licensed under the {short}v{version}",
                f"This program is free software: {change} {title} as published by the Free Software Foundation, "
                f"either version {version} of the License, or (at your option) any later version.",
                f"This program is free software; {change} {title} version {version} as published by the Free Software Foundation.")]
            out += [(id_, f"SPDX-License-Identifier: {id_}{end}") for end in ("-only", "-or-later", "+")]
    for short, name in CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            id_ = f"CC-{short}-{version}"
            ids |= {id_}
            kind = {"3.0": " Unported", "4.0": " International"}.get(version, "")
            out += [(id_, f"Licensed under CC {short} {version}"), (id_, f"Licensed under {id_}"), (id_, f"Creative Commons {name} {version}{kind} Public License"),
                    (id_, f"This work is licensed under a Creative Commons {name} {version}{kind} License")]
    for id_, name in NAMED.items():
        out += [(id_, name), (id_, f"Licensed under the {name}"), (id_, f"Released under the {name}")]
    return out + [(id_, f"SPDX-License-Identifier: {id_}") for id_ in sorted(ids)]


TEMPLATES = _notices()
# Words that tell licences apart, besides all with a digit.
NAMES = {b"affero", b"apache", b"artistic", b"boost", b"bsd", b"by", b"cc", b"eclipse", b"gnu", b"isc", b"lesser", b"library", b"mit", b"mozilla",
         b"spdx-license-identifier", b"zlib", *(name.lower().encode() for name in CREATIVE_COMMONS.values()),
         *(name.lower().encode() for name in CREATIVE_COMMONS)}
# Every notice and licence text has one of these.
MENTION = re.compile(r"(?i)licen[cs]e|permission|permitted|public\s+domain|creative\s+commons|\b[al]?gplv")
COMMENT = re.compile(r"\s*(?:/\*+|\*+/?|//+|#+|;+|--+|%+|<!--|\"\"\")")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
LEAST = 0.7
PUNCTUATION = b".,;:!?\"'()[]{}<>*#/"


def license_texts() -> list[tuple[str, str]]:
    """The whole texts of common licences."""
    return [(name, pkgutil.get_data(__package__, f"license_texts/{name}.txt").decode("utf-8", "replace")) for name in TEXTS]


def notices(text: str) -> list[str]:
    """The lines, paragraphs and their sentences that may state a licence, without comment marks.

    A paragraph ends at a blank line and where comments begin or end.
    """
    if not MENTION.search(text):
        return []
    found, lines, open_, before = [], [], False, None
    for line in [*text.splitlines(), ""]:
        mark = COMMENT.match(line)
        comment = open_ or mark is not None
        open_ = ("/*" in line or "<!--" in line or open_) and not ("*/" in line or "-->" in line)
        line = line[mark.end():] if mark else line
        line = line.strip(" \t*/#-<>")
        if lines and (not line or comment != before):
            paragraph = " ".join(lines)
            if MENTION.search(paragraph):
                found += [*lines, paragraph, *re.split(r"(?<=[.;:!?])\s+(?=[A-Z\"'(])", paragraph)]
            lines = []
        if line:
            lines.append(line)
        before = comment
    return [x for x in dict.fromkeys(found) if MENTION.search(x)]


def _terms(text: str) -> Counter:
    return Counter(w for w in (w.strip(PUNCTUATION) for w in words(text)) if w)


class Templates:
    """Licence templates as sparse unit vectors; terms that no template holds weigh 1.

    With ``named``, only templates count whose names and versions all stand in the text.
    """

    def __init__(self, templates: list[tuple[str, str]], documents: int, frequency: dict[bytes, int], named: bool = True):
        self.weights = {t: math.log((documents + 1) / (n + 1)) + 1 for t, n in frequency.items()}
        self.holders: dict[bytes, list[tuple[int, float]]] = {}
        self.names = [name for name, _ in templates]
        self.needed = [{t for t in _terms(text) if t in NAMES or re.search(rb"\d", t)} if named else set() for _, text in templates]
        for at, (_, text) in enumerate(templates):
            for term, weight in self._vector(_terms(text)).items():
                self.holders.setdefault(term, []).append((at, weight))

    def _vector(self, terms: Counter) -> dict[bytes, float]:
        vector = {t: n * self.weights.get(t, 1.0) for t, n in terms.items()}
        length = math.sqrt(sum(w * w for w in vector.values()))
        return {t: w / length for t, w in vector.items()}

    def nearest(self, text: str) -> tuple[float, str | None]:
        """The largest cosine and its licence, of equal ones the first by name."""
        terms = _terms(text)
        if not terms.keys() & self.holders.keys():
            return 0.0, None
        cosines: dict[int, float] = {}
        for term, weight in self._vector(terms).items():
            for at, other in self.holders.get(term, ()):
                cosines[at] = cosines.get(at, 0.0) + weight * other
        cosines = {at: cosine for at, cosine in cosines.items() if self.needed[at] <= terms.keys()}
        if not cosines:
            return 0.0, None
        best = min(cosines, key=lambda at: (-round(cosines[at], 12), self.names[at]))
        return min(cosines[best], 1.0), self.names[best]


def file_licenses(files: DataFrame, path: str = "path", text: str = "text", keep: tuple[str, ...] = (),
                  templates: list[tuple[str, str]] = TEMPLATES, least: float = LEAST) -> DataFrame:
    """The licence of every file.

    Returns one row per input row: the columns in ``keep``, ``path``, ``license`` (NULL if none is
    stated), ``cosine`` of the notice or text with its template and ``stated_in`` (the file's own path, or
    the directory it inherits from). Of several notices the likest counts, then the first by
    name; in a licence file, its title counts first, then its whole text. A directory with several licence files has that of the likest notice. Files that are
    NULL or empty may inherit; files without a path do not.
    """
    spark = files.sparkSession
    texts = license_texts()
    vocabulary = spark.sparkContext.broadcast({t for _, notice in [*templates, *texts] for t in _terms(notice)})
    rows = files.select(*keep, F.col(path).alias("path"), F.col(text).alias("text"))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        total = 0
        for batch in batches:
            total += len(batch)
            for value in batch["text"]:
                seen.update(_terms(value).keys() & vocabulary.value)
        yield pd.DataFrame({"term": [*seen, b""], "n": [*seen.values(), total]})

    frequency = {bytes(r["term"]): r["n"] for r in rows.select("text").mapInPandas(
        counted, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    documents = frequency.pop(b"", 0)
    frequency = {t: frequency.get(t, 0) for t in vocabulary.value}
    model = spark.sparkContext.broadcast((Templates(templates, documents, frequency), Templates(texts, documents, frequency, named=False)))
    is_license_file = re.compile(LICENSE_FILE)

    def scanned(paths: pd.Series, texts: pd.Series) -> pd.DataFrame:
        short, whole = model.value
        out = []
        for name, value in zip(paths, texts):
            value = value or ""
            cosine, license_ = 0.0, None
            if is_license_file.search((name or "").rpartition("/")[2]):
                title = " ".join(re.split(r"\n\s*\n", value.strip(), maxsplit=1)[0].split())
                cosine, license_ = short.nearest(title)
                if cosine < least:
                    cosine, license_ = whole.nearest(value)
            if cosine < least:
                cosine, license_ = min(map(short.nearest, notices(value)), key=lambda x: (-round(x[0], 12), x[1] or ""), default=(0.0, None))
            out.append((license_, cosine) if cosine >= least else (None, None))
        return pd.DataFrame(out, columns=["license", "cosine"])

    udf = F.pandas_udf(scanned, "license string, cosine double")
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    found = rows.select(*keep, "path", directory.alias("directory"), udf("path", "text").alias("own"))
    found = found.checkpoint()
    name = F.regexp_extract("path", "[^/]*$", 0)
    stated = found.where(name.rlike(LICENSE_FILE) & F.col("own.license").isNotNull()).groupBy("directory").agg(
        F.max(F.struct("own.cosine", "own.license")).alias("theirs"))

    # A directory's ancestors, itself included, are the beginnings of its path.
    steps = F.split("directory", "/")
    above = found.where("own.license is null and path is not null").select("directory").distinct().withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(steps)))).select(
        "directory", "depth", F.array_join(F.slice(steps, 1, F.col("depth")), "/").alias("ancestor"))
    inherited = above.join(stated.withColumnRenamed("directory", "ancestor"), "ancestor").groupBy("directory").agg(
        F.max_by(F.struct("ancestor", "theirs.license", "theirs.cosine"), "depth").alias("theirs"))
    own = F.col("own.license").isNotNull()
    return found.join(inherited, "directory", "left").select(
        *keep, "path", F.coalesce("own.license", "theirs.license").alias("license"),
        F.coalesce("own.cosine", "theirs.cosine").alias("cosine"),
        F.when(own, F.col("path")).otherwise(F.col("theirs.ancestor")).alias("stated_in"))
