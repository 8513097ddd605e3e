"""Find license notices in texts.

Windows over the words of a text are looked up by MinHash: each hash function
picks the smallest of a window's shingles, and a window is a candidate for a
template if one function picks the same shingle for both.  Windows are twice as
long as the template and overlap by half, so every place of the template lies
whole in one of them, and at least a third of their shingles agree; with
``FUNCTIONS`` functions of one band each, all but one in 10,000 are found.
Candidates are kept if they contain enough of the template's shingles, and the
words that tell its version and variant from others.
"""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FUNCTIONS = 24
SHINGLE = 5
CONTAINED = 0.8

#: What a whole text must have to be this license and not a similar one.
TELLING = {
    "0BSD": "purpose with or without fee is hereby granted",
    "BSD-3-Clause": "endorse or promote products derived from this software",
    "GFDL-1.2": "version 1.2, November 2002", "GFDL-1.3": "version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License version 1, February 1989", "GPL-2.0": "GNU General Public License version 2, June 1991",
    "GPL-3.0": "GNU General Public License version 3, 29 June 2007", "ISC": "copyright notice and this permission notice appear in all copies",
    "LGPL-2.0": "GNU Library General Public License", "LGPL-2.1": "GNU Lesser General Public License version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License version 3, 29 June 2007",
    "MIT": "copyright notice and this permission notice", "MPL-1.1": "Mozilla Public License version 1.1", "MPL-2.0": "Mozilla Public License version 2.0",
}


def _notices() -> list[tuple[str, str, str]]:
    """(SPDX identifier, text, words in it that tell it from similar ones) of whole licenses and of the notices that name them.

    The whole text of a GNU license doesn't say whether later versions may be
    used, so its identifier has neither "only" nor "or-later".
    """
    found = [(p.stem, p.read_text(encoding="utf-8"), TELLING.get(p.stem, "")) for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))]
    found += [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", ""),
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                       "compliance with the License. You may obtain a copy of the License at", "the Apache License, Version 2.0"),
        ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files, to deal in the Software without restriction", ""),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                    "distributed with this file, You can obtain one at", "Mozilla Public License, v. 2.0"),
        ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
         "Eclipse Public License 2.0"),
    ]
    for name, called in (("MIT", "MIT"), ("ISC", "ISC"), ("BSD-2-Clause", "BSD 2-Clause"), ("BSD-3-Clause", "BSD 3-Clause")):
        found += [(name, f"{verb} under the {called} License.", "") for verb in ("Released", "Licensed")]
    for kind, called in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
                         ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version, where in (("4.0", "International"), ("3.0", "Unported")):
            named = f"Creative Commons {called} {version} {where} License"
            found += [(f"CC-{kind}-{version}", f"This work is licensed under a {named}.", named),
                      (f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.", f"under CC {kind} {version}")]
    for kind, called, versions in (("GPL", "General", "23"), ("LGPL", "Lesser General", ("2.1", "3")), ("AGPL", "Affero General", "3")):
        for version in versions:
            spdx = f"{kind}-{version}" + ".0" * (len(version) == 1)
            named = f"GNU {called} Public License"
            found += [(f"{spdx}-only", f"This work is licensed under the {named}, version {version}.", f"{named}, version {version}")]
            found += [(f"{spdx}-or-later", f"This work is licensed under the {named}, version {version} {later}.", f"{named}, version {version} {later}")
                      for later in ("or later", "or any later version")]
            for what in ("program", "library"):
                start = f"This {what} is free software: you can redistribute it and/or modify it under the terms of the {named} "
                found += [(f"{spdx}-or-later", f"{start}as published by the Free Software Foundation, either version {version} of the License, or "
                                               "(at your option) any later version.",
                           f"{named} as published by the Free Software Foundation, either version {version} of the License, or"),
                          (f"{spdx}-only", f"{start}as published by the Free Software Foundation, version {version} of the License.",
                           f"{named} as published by the Free Software Foundation, version {version} of the License"),
                          (f"{spdx}-only", f"{start}version {version} as published by the Free Software Foundation.", f"{named} version {version} as published by")]
    return found


TEMPLATES = _notices()


def words(text: Column) -> Column:
    """Words of letters and digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(text: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` words, in order; none for fewer words or null."""

    def runs(of: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(of) - SHINGLE + 1)
        found = F.transform(starts, lambda i: F.xxhash64(F.slice(of, i, SHINGLE)))
        return F.when(F.size(of) >= SHINGLE, found).otherwise(F.array().cast("array<long>"))

    # As an element of an array the words are found once, not again for each run.
    return F.coalesce(F.transform(F.array(words(text)), runs)[0], F.array().cast("array<long>"))


def smallest(found: Column, function: int) -> Column:
    """The shingle that one hash function picks."""
    return F.array_min(F.transform(found, lambda x: F.struct(F.xxhash64(x, F.lit(function)).alias("h"), x.alias("shingle"))))["shingle"]


def templates(spark: SparkSession, notices: list[tuple[str, str, str]]) -> DataFrame:
    """(license, template, words, runs, shingles, needed, length, picks) of each notice; ``length`` is its number of shingles."""
    known = spark.createDataFrame(notices, "license string, text string, telling string")
    known = known.select("*", shingles(F.col("text")).alias("runs"), words(F.col("text")).alias("words"), shingles(F.col("telling")).alias("needed"))
    known = known.where(F.size("runs") > 0).withColumn("shingles", F.array_distinct("runs"))
    return known.select("license", F.xxhash64("text", "license").alias("template"), "words", "runs", "shingles", "needed", F.size("shingles").alias("length"),
                        F.array(*[smallest(F.col("shingles"), k) for k in range(FUNCTIONS)]).alias("picks"))


def signal_words(known: list) -> set[str]:
    """Words of which every text with one of the notices has at least one.

    More of a notice's shingles than a match may lack have one of these words.
    """
    found: set[str] = set()
    for row in sorted(known, key=lambda r: r["length"]):
        runs = {x: set(row["words"][i:i + SHINGLE]) for i, x in enumerate(row["runs"])}
        while sum(bool(own & found) for own in runs.values()) <= (1 - CONTAINED) * len(runs) + 1e-6:
            counts = Counter(w for own in runs.values() if not own & found for w in own)
            found.add(max(counts, key=lambda w: (len(w) > 6, counts[w], w)))
    return found


def license_notices(documents: DataFrame, notices: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """(doc_id, license, contained, word): the best place of each license in each document that has it.

    ``contained`` is the share of the template's shingles there, 0.8 at least;
    ``word`` is where the window starts, from 0.  Where a place fits several
    licenses, the one that accounts for most of it counts.  Texts that are null
    or have fewer than five words have no notice.  Rows with the same doc_id
    count as one.
    """
    known = templates(documents.sparkSession, notices)
    rows = known.collect()
    picked = F.array(*[F.lit(x) for x in sorted({x for r in rows for x in r["picks"]})]).cast("array<long>")
    # Only a window that has a picked shingle can be a candidate, so all others are passed over.
    found = documents.where(F.col("text").rlike("(?iu)" + "|".join(sorted(signal_words(rows))))).select("doc_id", shingles(F.col("text")).alias("found"))
    found = found.withColumn("hits", F.array_intersect("found", picked)).where(F.size("hits") > 0)
    by_pick: dict[int, set[int]] = {}
    for r in rows:
        for x in r["picks"]:
            by_pick.setdefault(x, set()).add(r["length"])
    lengths = F.create_map(*[c for x, own in by_pick.items() for c in (F.lit(x), F.array(*map(F.lit, sorted(own))))])
    sized = found.withColumn("length", F.explode(F.array_distinct(F.flatten(F.transform("hits", lambda x: lengths[x])))))
    windows = sized.withColumn("word", F.explode(F.sequence(F.lit(0), F.size("found") - 1, F.col("length"))))
    windows = windows.select("doc_id", "length", "word", F.expr("slice(found, word + 1, 2 * length)").alias("found"))
    windows = windows.where(F.arrays_overlap("found", picked))
    bands = F.posexplode(F.array(*[smallest(F.col("found"), k) for k in range(FUNCTIONS)])).alias("band", "pick")
    own = known.select("license", "template", "shingles", "needed", F.col("length").alias("size"), F.posexplode("picks").alias("of", "picked"))
    candidates = windows.select("*", bands).join(F.broadcast(own), (F.col("band") == F.col("of")) & (F.col("pick") == F.col("picked"))
                                                 & (F.col("length") == F.col("size")))
    matches = candidates.withColumn("shared", F.array_intersect("found", "shingles")).withColumn("n", F.size("shared"))
    matches = matches.withColumn("contained", F.col("n") / F.col("size")).where(
        (F.col("contained") >= CONTAINED) & (F.size(F.array_except("needed", "found")) == 0))
    at = lambda k: (F.col("word") + F.array_position("found", F.element_at("shared", k))).cast("long")
    match = F.struct("license", "contained", "word", "n", at(F.lit(1)).alias("first"), at(F.floor(F.col("n") / 2).cast("int") + 1 - (F.col("n") % 2 == 0).cast("int")).alias("middle"),
                     at(F.lit(-1)).alias("last"), "shared")

    def better(a: Column, b: Column) -> Column:
        """Whether ``b`` has most of ``a`` and more, at the same place."""
        return ((b["license"] != a["license"]) & (b["n"] > a["n"]) & a["middle"].between(b["first"], b["last"])
                & (2 * F.size(F.array_intersect(a["shared"], b["shared"])) >= a["n"]))

    places = matches.groupBy("doc_id").agg(F.collect_set(match).alias("all"))
    kept = places.select("doc_id", F.explode(F.filter("all", lambda a: ~F.exists("all", lambda b: better(a, b)))).alias("m")).select("doc_id", "m.*")
    return (kept.groupBy("doc_id", "license").agg(F.max(F.struct("contained", (-F.col("word")).alias("back"))).alias("best"))
            .select("doc_id", "license", "best.contained", (-F.col("best.back")).alias("word")))
