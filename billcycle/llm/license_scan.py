"""Licence notices in documents, also where a few of their words differ.

Overlapping windows of a document's words are compared with templates by
MinHash: a window and a template that agree in one of many minima are
candidates, and there are so many that a window with a notice in it is missed
less than once in a million times. Candidates are confirmed by the exact share of
the template's word shingles that the window has.

Everything is built from Spark's own functions and runs in the JVM.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
CONTAINMENT = 0.8
MISSED = 1e-6

#: Notices as they stand at the head or foot of published texts.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related rights to this work.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
    "provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
_GNU = (
    "This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
)
#: The sentences that grant the licence, in its own text or in the header of a file.
GRANTS = {
    "AGPL-3.0": [_GNU.format("program", ":", "Affero ", "3")],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "GPL-2.0": [_GNU.format("program", ";", "", "2")],
    "GPL-3.0": [_GNU.format("program", ":", "", "3")],
    "LGPL-2.1": [_GNU.format("library", ";", "Lesser ", "2.1")],
    "LGPL-3.0": [_GNU.format("library", ":", "Lesser ", "3")],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ],
}
KNOWN = {k: [*([NOTICES[k]] if k in NOTICES else []), *GRANTS.get(k, [])] for k in sorted(NOTICES | GRANTS)}


def _template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _shingles(words: list[str]) -> list[str]:
    return sorted({" ".join(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)})


def _anchors(words: list[str]) -> list[str]:
    """Words of which a text must have one to have the required share of
    shingles: a single one if that is enough, and long ones, which are rare."""
    runs = [words[i : i + SHINGLE] for i in range(len(words) - SHINGLE + 1)]
    with_word = {w: {" ".join(r) for r in runs if w in r} for w in words}
    spare = (1 - CONTAINMENT) * len(_shingles(words)) + 1e-9
    by_length = sorted(with_word, key=lambda w: (len(w), w), reverse=True)
    for w in by_length:
        if len(with_word[w]) > spare:
            return [w]
    chosen, covered = [], set()
    for w in by_length:
        if len(covered) <= spare and with_word[w] - covered:
            chosen.append(w)
            covered |= with_word[w]
    return chosen


def _family(license_id: str) -> str:
    """Licences whose notices differ in a few words only: versions, and those of the GNU project."""
    return re.sub(r"^[AL](?=GPL)|-[\d.]+$", "", license_id)


def _minima(shingles: str, count: int) -> Column:
    """The least hash of the shingles under each of `count` hash functions."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(count)), lambda k: F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, k)))
    )


def _windows(runs: str, size: int) -> Column:
    """Overlapping windows of `size` words, as structs of `size`, `word` and the window's `runs`."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(runs) - 1, F.lit(0)), F.lit(size // 2 - size // 8))
    return F.transform(
        starts,
        lambda at: F.struct(F.lit(size).alias("size"), at.alias("word"), F.slice(runs, at + 1, size - SHINGLE + 1).alias("runs")),
    )


def license_notices(docs: DataFrame, notices: dict[str, str | list[str]] = KNOWN) -> DataFrame:
    """`doc_id`, `license_id`, `containment` (the share of the notice's shingles,
    0.8 to 1) and `word`, the number of the first word of the window that has
    most of it, for every notice in `docs` (unique `doc_id`, `text`; more columns are ignored).

    Words are runs of letters and digits, in any case. A notice needs 5 words
    or more. Null and empty texts have none; a notice found several times
    in a document is one row. A licence can have several notices. Of versions of
    one licence, those count that are there word for word, or else the one that
    most is there of, the latest if they are equal.
    """
    texts_of = [(k, t) for k, own in notices.items() for t in ([own] if isinstance(own, str) else own)]
    short = [k for k, t in texts_of if len(_template_words(t)) < SHINGLE]
    if short:
        raise ValueError(f"notices of fewer than {SHINGLE} words: {', '.join(short)}")
    templates = [(k, _template_words(t)) for k, t in texts_of]
    lower = F.lower("text")
    # no notice can be in a text that lacks its anchor, so most texts need no windows
    anchored = F.lit(False)
    for word in sorted({a for _, w in templates for a in _anchors(w)}):
        anchored |= F.contains(lower, F.lit(word))
    words = F.filter(F.split(lower, r"[^\p{L}\p{N}]+"), lambda w: w != "")
    texts = docs.where(anchored).select("doc_id", words.alias("words"))
    runs = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - (SHINGLE - 1), F.lit(0))), lambda _, i: F.concat_ws(" ", F.slice("words", i + 1, SHINGLE))
    )
    texts = texts.select("doc_id", runs.alias("runs"))
    # windows twice as long as the notice, a half apart, hold it wholly with some words more
    sizes = sorted({2 * len(w) for _, w in templates})
    windows = F.flatten(F.array(*[_windows("runs", size) for size in sizes]))
    least = min(CONTAINMENT * len(_shingles(w)) / (2 * len(w)) for _, w in templates)
    count = math.ceil(math.log(MISSED) / math.log1p(-least))
    known = docs.sparkSession.createDataFrame(
        [(k, _family(k), 2 * len(w), _shingles(w)) for k, w in templates], "license_id string, family string, size int, shingles array<string>"
    )
    known = known.withColumn("known_minima", _minima("shingles", count))
    # explode() would make Spark test the windows of all texts, those without an anchor included
    found = texts.select("doc_id", F.explode_outer(windows).alias("w")).select("doc_id", "w.*")
    # and only windows with the anchor of a notice of their size need minima
    text, near = F.concat_ws(" ", "runs"), F.lit(False)
    for size, word in sorted({(2 * len(w), a) for _, w in templates for a in _anchors(w)}):
        near |= (F.col("size") == size) & F.contains(text, F.lit(word))
    found = found.where(near).withColumn("minima", _minima("runs", count))
    common = F.size(F.array_intersect("runs", "shingles"))
    # the notices are a list that the caller holds, so they fit in every task
    found = (
        found.join(F.broadcast(known), "size")
        .where(F.exists(F.arrays_zip("minima", "known_minima"), lambda m: m.minima == m.known_minima))
        .withColumn("containment", common / F.size("shingles"))
        .where(F.col("containment") >= CONTAINMENT)
        .groupBy("doc_id", "family", "license_id")
        .agg(F.max("containment").alias("containment"), F.max_by("word", F.struct("containment", -F.col("word"))).alias("word"))
    )
    best = F.max(F.struct("containment", "license_id")).over(Window.partitionBy("doc_id", "family"))
    found = found.withColumn("best", best).where((F.col("containment") == 1) | (F.col("license_id") == F.col("best.license_id")))
    return found.select("doc_id", "license_id", "containment", "word")
