"""Find licence notices in files and let directories pass them on to files without one."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices that files carry, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
}
_GPL = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Paragraphs of licences and of the usual file headers, by SPDX identifier.
PARAGRAPHS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
    "copyright notice and this permission notice appear in all copies.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
    "You may obtain a copy of the License at",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
    "You can obtain one at http://mozilla.org/MPL/2.0/.",
    "GPL-2.0": _GPL.format("General Public License", "2"),
    "GPL-3.0": _GPL.format("General Public License", "3"),
    "LGPL-2.1": _GPL.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GPL.format("Lesser General Public License", "3"),
    "AGPL-3.0": _GPL.format("Affero General Public License", "3"),
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International Public License",
}
#: Lines that name a licence and nothing else.
TITLES = {"MIT": "MIT License", "ISC": "ISC License", "Apache-2.0": "Apache License, Version 2.0", "MPL-2.0": "Mozilla Public License Version 2.0"}
#: A line or paragraph can only be a notice if this occurs in it.
NOTICE_HINT = r"(?i)licen[sc]e|redistribution|permission\s+(is\s+hereby|to\s+use)"
#: The licence expression that a file declares about itself.
_SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
DECLARED = rf"SPDX-License-Identifier:[ \t]*({_SPDX_ID}(?: +(?:AND|OR|WITH) +{_SPDX_ID})*)"
#: What starts a line of a comment.
COMMENT_MARK = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--)?[ \t\r]*"
#: Names of files whose licence holds for their whole directory.
LICENSE_FILES = r"(?i)^(licen[sc]e|copying)([.-].*)?$"
#: Least cosine similarity of a line and a notice.
LEAST_SIMILARITY = 0.8
#: The same for a whole licence file and a licence's full text. Long texts share many common words.
LEAST_TEXT_SIMILARITY = 0.9

_SPLIT = "[^a-z0-9-]+"


def notice_weights(notices: Mapping[str, str]) -> tuple[dict[str, float], float, dict[str, dict[str, float]]]:
    """Inverse document frequency of each term over the notices, that of any other term, and each notice as a unit vector."""
    import re

    terms = {name: Counter(t for t in re.split(_SPLIT, text.lower()) if t) for name, text in notices.items()}
    found = Counter(t for own in terms.values() for t in own)
    idf = {t: math.log((1 + len(terms)) / (1 + n)) + 1 for t, n in found.items()}
    vectors = {}
    for name, own in terms.items():
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in own.items()))
        vectors[name] = {t: n * idf[t] / norm for t, n in own.items()}
    return idf, math.log(1 + len(terms)) + 1, vectors


def full_texts() -> dict[str, str]:
    """The whole texts of common licences, by SPDX identifier."""
    return {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


def find_notices(files: DataFrame, path: str = "path", text: str = "text", notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of the best notice in each file that has one.

    Every line and paragraph that may be a notice, and every licence file as a whole, becomes a
    sparse TF-IDF vector and is compared by cosine with all notices, paragraphs or full
    texts of licences; the most similar one wins, and of equals the first by name. An SPDX line
    counts before all others. Null paths and texts have none; files that share a path count as one.
    """
    spark = files.sparkSession
    known = {"line": notices, "title": TITLES, "paragraph": PARAGRAPHS, "file": full_texts()}
    rarities, others, vectors = [], [], []
    for kind, texts in known.items():
        idf, other, units = notice_weights(texts)
        rarities += [(kind, t, x) for t, x in idf.items()]
        others.append((kind, other))
        vectors += [(kind, n, t, w) for n, own in units.items() for t, w in own.items()]
    # All tables are as small as the known texts.
    rarity = F.broadcast(spark.createDataFrame(rarities, "kind string, term string, idf double"))
    weights = F.broadcast(spark.createDataFrame(vectors, "kind string, license string, term string, weight double"))
    other = F.create_map(*(F.lit(x) for pair in others for x in pair))[F.col("kind")]

    hinted = files.where(F.col(text).rlike(NOTICE_HINT)).select(F.col(path).alias("path"), F.col(text).alias("text"))
    may_be = lambda parts: F.filter(parts, lambda x: x.rlike(NOTICE_HINT))
    named = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILES)
    tagged = lambda kind, parts: F.transform(parts, lambda x: F.struct(F.lit(kind).alias("kind"), x.alias("passage")))
    lines = may_be(F.split("text", "\n"))
    paragraphs = may_be(F.split(F.regexp_replace("text", COMMENT_MARK, ""), "\n\\s*\n"))
    whole = F.when(named, F.array("text")).otherwise(F.array().cast("array<string>"))
    passages = hinted.select("path", F.explode(F.concat(
        tagged("line", lines), tagged("title", lines), tagged("paragraph", paragraphs), tagged("file", whole))).alias("part")
    ).select("path", "part.kind", F.xxhash64("part.passage").alias("id"), "part.passage").dropDuplicates(["path", "kind", "id"])
    own = ["path", "kind", "id"]
    terms = passages.select(*own, F.explode(F.split(F.lower("passage"), _SPLIT)).alias("term")).where("term != ''").groupBy(*own, "term").count()
    valued = terms.join(rarity, ["kind", "term"], "left").withColumn("value", F.col("count") * F.coalesce("idf", other))
    norms = valued.groupBy(*own).agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    near = valued.join(weights, ["kind", "term"]).groupBy(*own, "license").agg(F.sum(F.col("value") * F.col("weight")).alias("dot")).join(norms, own)
    least = F.when(F.col("kind") == "file", LEAST_TEXT_SIMILARITY).otherwise(LEAST_SIMILARITY)
    scored = near.withColumn("similarity", F.round(F.col("dot") / F.col("norm"), 9)).where(F.col("similarity") >= least)
    declared = hinted.select("path", F.regexp_extract("text", DECLARED, 1).alias("license")).where("license != ''")
    found = scored.select("path", F.lit(1).alias("turn"), (-F.col("similarity")).alias("distance"), "license").union(
        declared.select("path", F.lit(0), F.lit(-1.0), "license")
    )
    best = found.groupBy("path").agg(F.min(F.struct("turn", "distance", "license")).alias("best"))
    return best.select("path", F.col("best.license").alias("license"), (-F.col("best.distance")).alias("similarity"))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """The licence of every path: its own notice, or that of the nearest directory above it.

    A directory has the licence of the licence files directly in it, of several the first by file
    name. ``found_in`` is the path of the notice that counts: the file itself or a licence
    file. Files without any have nulls. Equal paths are one file; null paths are left out.
    """
    own = find_notices(files.where(F.col(path).isNotNull()), path, text, notices)
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    named = own.where(F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENSE_FILES))
    folders = named.groupBy(folder.alias("folder")).agg(F.min(F.struct(F.col("path").alias("found_in"), F.col("license").alias("inherited"))).alias("above"))
    paths = files.where(F.col(path).isNotNull()).select(F.col(path).alias("path")).distinct().join(own, "path", "left")
    # Each directory above a file, from its own to the topmost.
    steps = F.split(F.col("path"), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps) - 1), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (
        paths.where("license is null").select("path", F.explode(F.array_distinct(above)).alias("folder")).join(folders, "folder")
        .groupBy("path").agg(F.max_by("above", F.length("folder")).alias("above"))
    )
    return paths.join(inherited, "path", "left").select(
        "path", F.coalesce("license", "above.inherited").alias("license"), "similarity",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("above.found_in")).alias("found_in"),
    )
