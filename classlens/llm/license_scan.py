"""Find license notices in texts with MinHash bands over overlapping windows.

A text's shingles, of five words or as long as a shorter notice, are cut into windows twice as
long as a notice, half overlapping, so that every notice lies whole in one of them. A window
retrieves the notices that share the smallest value of at least one of many hash functions; how
many is set so that a window holding a notice retrieves it with a probability of at least
``RECALL``. Retrieved notices are then compared exactly. Only windows with a word that no match
can lack are looked at. Everything is a DataFrame expression on one row: nothing is shuffled.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classlens.llm.inputs import read_table

SHINGLE = 5
CONTAINMENT = 0.75
RECALL = 0.9999

#: Notices of common licences, found also where a few of their words differ.
NOTICES = {
    "mit": "Released under the MIT License.",
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "gpl-3.0": "GNU General Public License, version 3",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International "
        "License.",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        "this software and associated documentation files (the \"Software\"), to deal in the "
        "Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "apache-2.0-text": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may "
        "not use this file except in compliance with the License. You may obtain a copy of the "
        "License at",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    "unlicense-text": "This is free and unencumbered software released into the public domain. "
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    "gpl-3.0-preamble": "The licenses for most software and other practical works are designed to "
        "take away your freedom to share and change the works. By contrast, the GNU General "
        "Public License is intended to guarantee your freedom to share and change all versions of "
        "a program--to make sure it remains free software for all its users",
    "gpl-2.0-preamble": "The licenses for most software are designed to take away your freedom to "
        "share and change it. By contrast, the GNU General Public License is intended to guarantee "
        "your freedom to share and change free software--to make sure the software is free for "
        "all its users",
    "mit-disclaimer": "The software is provided \"as is\", without warranty of any kind, express or "
        "implied, including but not limited to the warranties of merchantability, fitness for a "
        "particular purpose and noninfringement. In no event shall the authors or copyright "
        "holders be liable for any claim, damages or other liability",
    "apache-2.0-disclaimer": "Unless required by applicable law or agreed to in writing, software "
        "distributed under the License is distributed on an \"as is\" basis, without warranties or "
        "conditions of any kind, either express or implied",
    "apache-2.0-section-7": "Unless required by applicable law or agreed to in writing, Licensor "
        "provides the Work (and each Contributor provides its Contributions) on an \"as is\" basis, "
        "without warranties or conditions of any kind, either express or implied",
    "mpl-2.0-disclaimer": "Covered Software is provided under this License on an \"as is\" basis, "
        "without warranty of any kind, either expressed, implied, or statutory, including, without "
        "limitation, warranties that the Covered Software is free of defects, merchantable, fit "
        "for a particular purpose or non-infringing",
    "mpl-2.0-text": "This Source Code Form is subject to the terms of the Mozilla Public License, "
        "v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at",
    "bsd-disclaimer": "and any express or implied warranties, including, but not limited to, the "
        "implied warranties of merchantability and fitness for a particular purpose are "
        "disclaimed. In no event shall",
}


def _wordings() -> dict[str, list[str]]:
    """Usual short wordings by licence. They count only whole, since a single word or number
    tells one licence from another."""
    found = {
        "all-rights-reserved": ["All rights reserved"],
        "public-domain": ["released into the public domain", "dedicated to the public domain"],
        "cc0-1.0": ["CC0", "CC0 1.0", "Creative Commons Zero"],
        "unlicense": ["under the Unlicense"],
        "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0",
                       "Apache License v2.0", "Apache License, Version 2", "Apache License v2"],
        "mpl-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0",
                    "Mozilla Public License v2.0", "Mozilla Public License 2.0", "MPL 2.0",
                    "MPL version 2.0", "MPLv2", "MPL v2.0"],
        "epl-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0",
                    "Eclipse Public License, version 2.0", "Eclipse Public License v. 2.0",
                    "EPL 2.0"],
        "bsl-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    }
    for name, title in (("mit", "MIT"), ("isc", "ISC"), ("bsd", "BSD"),
                        ("bsd-2-clause", "BSD 2-Clause"), ("bsd-3-clause", "BSD 3-Clause")):
        found[name] = [f"{start} {title} {end}" for start in ("the", "under a", "under")
                       for end in ("License", "Licence")]
        found[name] += [f"{title} licensed", f"License: {title}", f"License Identifier: {title}",
                        f"{title} License Copyright"]
    for short, title, versions in (
        ("GPL", "General", ("2", "3")), ("LGPL", "Lesser General", ("2.1", "3")),
        ("AGPL", "Affero General", ("3",)),
    ):
        for v in versions:
            name = f"{short.lower()}-{v if '.' in v else v + '.0'}"
            full = f"GNU {title} Public License"
            found[name] = [f"{form}{v}" for form in (
                f"{full} version ", f"{full} v", f"{full} ", f"{short} version ", f"{short} v",
                f"{short}v", f"{short} ")]
            found[f"{name}-text"] = [
                f"{full} as published by the Free Software Foundation, {either}version {v}"
                for either in ("either ", "")]
    for short, title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ):
        for v in ("2.0", "2.5", "3.0", "4.0"):
            found[f"cc-{short.lower()}-{v}"] = [f"CC {short} {v}", f"Creative Commons {title} {v}"]
    return found


WORDINGS = _wordings()


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def passages(name: str, text: str, words: int = 60) -> dict[str, str]:
    """A whole licence text as notices of ``words`` words or more, named ``name#1`` and so on,
    so that any part of it is found by itself."""
    found = _words(text)
    n = max(1, len(found) // words)
    cuts = [len(found) * i // n for i in range(n + 1)]
    return {f"{name}#{i}": " ".join(found[a:b])
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False), 1) if b > a}


def _size(text: str) -> int:
    """Words in a shingle of a notice: a short notice is a single one."""
    return max(1, min(SHINGLE, len(_words(text))))


def _runs(text: str) -> list[list[str]]:
    words = _words(text)
    return [words[i : i + SHINGLE] for i in range(max(1, len(words) - SHINGLE + 1))]


def marker_words(notices: list[str]) -> list[str]:
    """Long words such that every text containing enough of a notice has one of them: they
    stand in more of each notice's shingles than a match may lack."""
    chosen: list[str] = []

    def covered(runs: list[list[str]]) -> bool:
        return sum(any(w in run for w in chosen) for run in runs) > (1 - CONTAINMENT) * len(runs)

    pending = [_runs(t) for t in notices if _words(t)]
    while pending := [runs for runs in pending if not covered(runs)]:
        counts: dict[str, int] = {}
        for runs in pending:
            for word in {w for run in runs for w in run} - set(chosen):
                counts[word] = counts.get(word, 0) + 1
        chosen.append(max(counts, key=lambda w: (len(w) >= 6, counts[w], len(w), w)))
    return sorted(chosen)


def _split(text: Column) -> Column:
    """The words of a text, as ``_words`` finds them."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingles(words: Column, size: int) -> Column:
    """Hashes of every run of ``size`` words; a shorter text is one run, an empty one has none."""
    n = F.size(words)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), n - (size - 1)))
    runs = F.transform(starts, lambda i: F.xxhash64(F.array_join(
        F.slice(words, i, size), " ")))
    return F.when(n > 0, runs).otherwise(F.expr("cast(array() as array<bigint>)"))


def _window_starts(words: Column, markers: list[str], size: int, step: int) -> Column:
    """Starts of the windows of ``2 * step`` shingles that hold a marker word. A window
    starts every ``step`` shingles, a power of two."""
    bits = step.bit_length() - 1
    final = F.shiftright(F.greatest(F.lit(0), F.size(words) - size), bits)

    def around(place: Column) -> Column:
        least = F.greatest(F.lit(0), place - (2 * step + size - 2)) + (step - 1)
        return F.sequence(F.shiftright(least, bits), F.least(F.shiftright(place, bits), final))

    places = F.array_compact(F.transform(words, lambda w, i: F.when(w.isin(markers), i)))
    return F.transform(F.array_distinct(F.flatten(F.transform(places, around))),
                       lambda k: k * step + 1)


def _judge(
    words: Column, size: int, width: int, seeds: Column, templates: Column
) -> Callable[[Column], Column]:
    """For a window's start: the templates it retrieves and contains."""

    def judge(start: Column) -> Column:
        def compare(window: Column) -> Column:
            smallest = F.transform(seeds, lambda s: F.array_min(
                F.transform(window, lambda h: h.bitwiseXOR(s))))
            retrieved = _with(smallest, lambda mins: F.filter(
                templates, lambda t: F.exists(
                    F.zip_with(mins, t["least"], lambda x, y: x == y), lambda same: same)))
            return F.filter(F.transform(retrieved, lambda t: F.struct(
                t["name"].alias("name"),
                (F.size(F.array_intersect(window, t["own"])) / F.size(t["own"])).alias(
                    "containment"),
                start.alias("window"), t["needed"].alias("needed"))),
                lambda m: m["containment"] >= m["needed"])

        return _with(F.slice(words, start, width + size - 1),
                     lambda part: _with(_shingles(part, size), compare))

    return judge


def _hashes(spark: SparkSession, notices: list[str]) -> dict[str, list[int]]:
    """The distinct shingles of each notice."""
    texts = spark.createDataFrame([(t, _size(t)) for t in notices], "notice string, size int")

    def of(size: int) -> Column:
        return F.when(F.col("size") == size, _with(
            _split(F.col("notice")), lambda words: _shingles(words, size)))

    own = F.coalesce(*[of(size) for size in range(1, SHINGLE + 1)])
    return dict(texts.select("notice", F.array_distinct(own)).collect())


def find_notices(documents: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """License notices in each document: ``notices``, or else ``NOTICES`` and ``WORDINGS``.

    Returns ``doc_id``, ``licenses`` (sorted names of the notices found) and ``matches``
    (``name``, ``containment`` and ``window``, the shingle where the window starts), one row
    per input row. Null and empty texts have none.
    """
    spark = documents.sparkSession
    given = NOTICES if notices is None else notices
    known_texts = [(n, t, CONTAINMENT) for n, t in given.items()]
    if notices is None:
        known_texts += [(n, t, 1.0) for n, several in WORDINGS.items() for t in several]
    known_texts = [k for k in known_texts if _words(k[1])]
    hashed = _hashes(spark, [t for _, t, _ in known_texts])
    draw = random.Random(8128)
    groups: dict[tuple[int, int], list[tuple[str, str, float]]] = {}
    for name, notice, needed in known_texts:
        step = 1 << (len(hashed[notice]) - 1).bit_length()
        groups.setdefault((_size(notice), step), []).append((name, notice, needed))

    markers = marker_words([t for _, t, _ in known_texts])
    marked = F.lower("text").rlike(
        "(?<![a-z0-9])(?:" + "|".join(markers) + ")(?![a-z0-9])")
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    longs = T.ArrayType(T.LongType())
    template = T.StructType([T.StructField("name", T.StringType()), T.StructField("own", longs),
                             T.StructField("least", longs),
                             T.StructField("needed", T.DoubleType())])
    fields, values = [], []
    kinds = sorted(groups)
    for size, step in kinds:
        members = groups[size, step]
        least = min(len(hashed[t]) for _, t, _ in members)
        overlap = math.ceil(CONTAINMENT * least)
        alike = overlap / (2 * step + least - overlap)
        bands = math.ceil(math.log(1 - RECALL) / math.log(1 - alike))
        seeds = [draw.getrandbits(64) - (1 << 63) for _ in range(bands)]
        fields += [T.StructField(f"seeds{size}_{step}", longs),
                   T.StructField(f"notices{size}_{step}", T.ArrayType(template))]
        values += [seeds, [(n, hashed[t], [min(h ^ s for h in hashed[t]) for s in seeds], needed)
                           for n, t, needed in members]]
    # One row of templates, read once and handed to every task as a value.
    known = spark.createDataFrame([tuple(values)], T.StructType(fields))
    docs = docs.withColumn("known", known.select(F.struct(*known.columns)).scalar())

    def matches_of(words: Column) -> Column:
        found = F.concat(*[F.flatten(F.transform(
            _window_starts(words, markers, size, step),
            _judge(words, size, 2 * step, F.col(f"known.seeds{size}_{step}"),
                   F.col(f"known.notices{size}_{step}"))
        )) for size, step in kinds])
        return F.array_sort(F.array_distinct(F.transform(found, lambda m: F.struct(
            m["name"].alias("name"), m["containment"].alias("containment"),
            m["window"].alias("window")))))

    matches = F.when(marked, _with(_split(F.col("text")), matches_of))
    none = F.expr("cast(array() as array<struct<name: string, containment: double, window: int>>)")
    return docs.select("doc_id", F.coalesce(matches, none).alias("matches")).select(
        "doc_id",
        F.array_distinct(F.transform("matches", lambda m: m["name"])).alias("licenses"), "matches")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document of ``documents``."""
    return find_notices(read_table(spark, data_dir, "documents"))
