"""Licence notices in documents: Dice coefficient over word bigrams, as native column expressions.

A notice is a line, a paragraph, the whole text, or any run of as many words
as a template has. 2 * shared / (a + b) can reach t only if the smaller set
has at least t / (2 - t) times the elements of the larger, and so many pairs
of the template are shared; only such passages are compared. Of passages that
cover each other, the one that shares most with its template names the licence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beaconlake.session import table_path

_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
              "provided that the following conditions are met:")
_BSD_CLAUSES = (" 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list "
                "of conditions and the following disclaimer in the documentation and/or other materials provided with the "
                "distribution.")
_BSD_NAMES = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")
_BSD_END = (" THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
            "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR "
            "PURPOSE ARE DISCLAIMED.")


def _gnu(kind: str, version: str, date: str, work: str = "program") -> tuple[str, ...]:
    """Short notice, the notices for any later and for this version only, and the heading of the licence text."""
    terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License"
    return (f"This work is licensed under the GNU {kind} Public License, version {version}.",
            f"{terms} as published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version.",
            f"{terms} version {version} as published by the Free Software Foundation.",
            f"GNU {kind} Public License Version {version}, {date}")


def _creative_commons(words: str, letters: str) -> tuple[str, ...]:
    return (f"This work is licensed under a Creative Commons {words} 4.0 International License.", f"Licensed under CC {letters} 4.0.",
            f"Creative Commons {words} 4.0 International Public License")


# Notices as authors put them into files, and the headings or texts of licences; more can be passed in.
TEMPLATES = {
    "MIT": ("Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at",
                   "Apache License Version 2.0, January 2004"),
    "GPL-2.0": _gnu("General", "2", "June 1991"),
    "GPL-3.0": _gnu("General", "3", "29 June 2007"),
    "LGPL-2.1": _gnu("Lesser General", "2.1", "February 1999", "library"),
    "LGPL-3.0": _gnu("Lesser General", "3", "29 June 2007"),
    "AGPL-3.0": _gnu("Affero General", "3", "19 November 2007"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
                "Licensed under the Mozilla Public License, version 2.0."),
    "EPL-2.0": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0.",),
    "ISC": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "0BSD": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
             "granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES",),
    "BSD-2-Clause": (_BSD_START + _BSD_CLAUSES + _BSD_END, "Released under the BSD 2-Clause License."),
    # The opening words alone are the same in both; the licence with three clauses is the usual one.
    "BSD-3-Clause": (_BSD_START, _BSD_START + _BSD_CLAUSES + _BSD_NAMES + _BSD_END, "Released under the BSD 3-Clause License."),
    "Zlib": ("This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
                "work.", "Creative Commons CC0 1.0 Universal"),
    "CC-BY-4.0": _creative_commons("Attribution", "BY"),
    "CC-BY-SA-4.0": _creative_commons("Attribution-ShareAlike", "BY-SA"),
    "CC-BY-ND-4.0": _creative_commons("Attribution-NoDerivatives", "BY-ND"),
    "CC-BY-NC-4.0": _creative_commons("Attribution-NonCommercial", "BY-NC"),
    "CC-BY-NC-SA-4.0": _creative_commons("Attribution-NonCommercial-ShareAlike", "BY-NC-SA"),
    "CC-BY-NC-ND-4.0": _creative_commons("Attribution-NonCommercial-NoDerivatives", "BY-NC-ND"),
}
MIN_DICE = 0.8


# Words, and line breaks with the blank lines after them.
TOKEN = r"[\p{L}\p{N}]+|\n(?:[\x20\t\r]*\n)*"
HIT = "struct<shared:int,dice:double,name:string,low:int,high:int>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _pairs(words: Column) -> Column:
    """Every word with the next one; null for the last."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda x, y: F.concat(x, F.lit(" "), y))


def _parts(breaks: Column, n: Column) -> Column:
    """``low`` and ``high`` of the word runs between ``breaks`` in ``n`` words."""
    return F.zip_with(F.concat(F.array(F.lit(0)), breaks), F.concat(breaks, F.array(n)), lambda x, y: F.struct(x.alias("low"), y.alias("high")))


def _passages(tokens: Column) -> Column:
    """Word runs of all lines and paragraphs and of the whole text."""
    breaks = F.filter(F.transform(tokens, lambda x, i: F.struct(x.alias("token"), i.alias("at"))), lambda s: s["token"].startswith("\n"))
    # The breaks before a break are no words.
    placed = F.transform(breaks, lambda s, i: F.struct((s["at"] - i).alias("at"), (F.length(F.translate(s["token"], " \t\r", "")) > 1).alias("blank")))
    return _let(placed, lambda b: _let(F.size(tokens) - F.size(b), lambda n: F.array_distinct(F.concat(
        _parts(b["at"], n), _parts(F.filter(b, lambda s: s["blank"])["at"], n), _parts(F.array().cast("array<int>"), n)))))


def _marker_words(pairs: list[str], bound: float) -> set[str]:
    """Words, long ones first, without which a passage misses too many pairs of a template to be close to it."""
    chosen: set[str] = set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if sum(not chosen.isdisjoint(p.split()) for p in pairs) > (1 - bound) * len(pairs):
            break
        chosen.add(word)
    return chosen


def find_licences(df: DataFrame, text: str = "text", templates: dict[str, tuple[str, ...]] | None = None,
                  min_dice: float = MIN_DICE) -> DataFrame:
    """``df`` with ``licences``: (dice, name) of every licence found, the closest first.

    Each licence stands there once, with its best passage. A null text has
    none. A column that is already named ``licences`` is replaced.
    """
    notices = [(name, re.findall(r"[^\W_]+", notice.lower())) for name, given in (templates or TEMPLATES).items() for notice in given]
    known = [(name, len(words), list(dict.fromkeys(map(" ".join, zip(words, words[1:]))))) for name, words in notices]
    bound = min_dice / (2 - min_dice)
    literal = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(n).alias("n"), F.lit(math.ceil(bound * len(pairs) - 1e-9)).alias("need"),
                                 F.array(*map(F.lit, pairs)).alias("pairs")) for name, n, pairs in known])
    every = F.array(*map(F.lit, dict.fromkeys(p for _, _, pairs in known for p in pairs)))
    markers = set().union(*[_marker_words(pairs, bound) for _, _, pairs in known])
    t = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    likely = t.rlike(rf"(?i)\b(?:{'|'.join(sorted(markers))})\b")

    def compared(k: Column, pairs: Column, run: Column) -> Column:
        own = F.array_distinct(F.slice(pairs, run["low"] + 1, run["high"] - run["low"] - 1))
        return _let(own, lambda w: _let(F.size(F.array_intersect(w, k["pairs"])), lambda shared: F.struct(
            shared.alias("shared"), (2.0 * shared / (F.size(w) + F.size(k["pairs"]))).alias("dice"), k["name"].alias("name"),
            run["low"].alias("low"), run["high"].alias("high"))))

    def hits(k: Column, pairs: Column, passages: Column) -> Column:
        n = F.size(pairs)
        places = F.filter(F.transform(pairs, lambda p, i: F.when(F.array_contains(k["pairs"], p), i)), lambda i: i.isNotNull())
        # A run that is close enough can begin at a shared pair and holds as many as are needed.
        starts = _let(places, lambda at: F.filter(at, lambda i, j: F.get(at, j + k["need"] - 1) - i < k["n"] - 1))
        low = lambda i: F.greatest(F.lit(0), F.least(i, n - k["n"]))
        runs = F.transform(starts, lambda i: F.struct(low(i).alias("low"), F.least(n, low(i) + k["n"]).alias("high")))
        # Four times the words of the largest set that fits is far above any notice, even one that repeats itself.
        fit = F.filter(passages, lambda r: (r["high"] - r["low"] > k["need"]) & ((r["high"] - r["low"]) * bound <= 4 * k["n"]))
        return F.filter(F.transform(F.array_distinct(F.concat(runs, fit)), lambda r: compared(k, pairs, r)), lambda s: s["dice"] >= min_dice)

    def covered(h: Column, other: Column) -> Column:
        both = F.least(h["high"], other["high"]) - F.greatest(h["low"], other["low"])
        return 2 * both > F.least(h["high"] - h["low"], other["high"] - other["low"])

    def closest(found: Column) -> Column:
        return F.aggregate(F.sort_array(found, False), F.array().cast(f"array<{HIT}>"), lambda taken, h: F.when(
            F.exists(taken, lambda other: covered(h, other)), taken).otherwise(F.concat(taken, F.array(h.cast(HIT)))))

    def search(tokens: Column) -> Column:
        def compare(pairs: Column) -> Column:
            fit = _let(F.array_intersect(pairs, every), lambda own: F.filter(
                literal, lambda k: F.size(F.array_intersect(own, k["pairs"])) >= k["need"]))
            return _let(fit, lambda ks: F.when(F.size(ks) > 0, _let(_passages(tokens), lambda passages: closest(
                F.flatten(F.transform(ks, lambda k: hits(k, pairs, passages)))))))

        return _let(_pairs(F.filter(tokens, lambda x: ~x.startswith("\n"))), compare)

    none = F.array().cast(f"array<{HIT}>")
    found = df.withColumn("__found", F.coalesce(F.when(likely, _let(F.regexp_extract_all(F.lower(t), F.lit(TOKEN), F.lit(0)), search)), none))
    best = F.transform(F.array_distinct(F.col("__found")["name"]), lambda n: F.array_max(F.transform(
        F.filter("__found", lambda s: s["name"] == n), lambda s: F.struct(s["dice"].alias("dice"), s["name"].alias("name")))))
    return found.withColumn("licences", F.sort_array(best, False)).drop("__found")


def licence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states, and the closest one with its coefficient."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    first = F.get("licences", F.lit(0))
    return find_licences(docs).select("doc_id", F.size("licences").alias("n_licences"), first["name"].alias("licence"),
                                      first["dice"].alias("dice"), F.array_join(F.transform("licences", lambda s: s["name"]), ",").alias("names"))
