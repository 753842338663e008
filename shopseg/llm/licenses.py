"""Finds licence statements in texts with ordered signature rules.

A rule is a regular expression for one way of naming one licence, or for a sentence that only
its text has. Keywords decide which
rules are tried on a text at all. Where matches overlap, a match inside a longer one gives
way, and of two that merely touch the rule that comes first wins. Rules see line breaks and
comment marks as single blanks, as statements are mostly wrapped. A few fixed phrases are
counted by word position besides, whatever the rules decide.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopseg.llm.common import BETWEEN, WORD, let, lower_ascii, scratch_table

#: Phrases that always count, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, keyword that must occur in the text, and pattern of the licence's name.
NAMES = [
    ("gpl-2.0", "gnu", r"gnu (?:general public licen[sc]e|gpl),? (?:version|v\.?) ?2(?:\.0)?"),
    ("gpl-3.0", "gnu", r"gnu (?:general public licen[sc]e|gpl),? (?:version|v\.?) ?3(?:\.0)?"),
    ("gpl", "gnu", r"gnu (?:general public licen[sc]e|gpl)"),
    ("gpl", "gpl", r"gpl(?:[ -]?v?[123](?:\.0)?)?(?:-only|-or-later|\+)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[sc]e,? (?:version|v\.?) ?2\.1"),
    ("lgpl-3.0", "lesser", r"gnu lesser general public licen[sc]e,? (?:version|v\.?) ?3(?:\.0)?"),
    ("lgpl", "lesser", r"gnu lesser general public licen[sc]e"),
    ("lgpl", "lgpl", r"lgpl(?:[ -]?v?[23](?:\.[01])?)?(?:-only|-or-later|\+)?"),
    ("agpl-3.0", "affero", r"gnu affero general public licen[sc]e(?:,? (?:version|v\.?) ?3(?:\.0)?)?"),
    ("agpl-3.0", "agpl", r"agpl(?:[ -]?v?3(?:\.0)?)?(?:-only|-or-later|\+)?"),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e(?:,? version 1\.[123])?"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e,? ?\(?(?:version|v\.?)? ?2(?:\.0)?\)?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e,? (?:version|v\.?) ?1\.1"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e"),
    ("mit", "mit", r"(?:mit|mit/x11|expat) licen[sc]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2[- ]clause|2[- ]clause bsd|freebsd) licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3[- ]clause|3[- ]clause bsd) licen[sc]e"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4[- ]clause|4[- ]clause bsd) licen[sc]e"),
    ("bsd", "bsd", r"(?:berkeley software distribution|bsd)(?:[- ]style)? licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e,? (?:version|v\.?) ?2(?:\.0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e,? (?:version|v\.?) ?1\.1"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: -)?,? (?:version|v\.?) ?2(?:\.0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("cddl", "cddl", r"(?:common development and distribution licen[sc]e|cddl)(?: ?1\.[01])?"),
    ("eupl", "european", r"european union public licen[sc]e(?:,? (?:version|v\.?) ?1\.[12])?"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e,? (?:version )?2(?:\.0)?"),
    ("artistic", "artistic", r"artistic licen[sc]e"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[sc]e"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e(?:,? (?:version )?1\.0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("psf", "python", r"python software foundation licen[sc]e(?:,? version 2)?"),
    ("ofl-1.1", "sil", r"sil open font licen[sc]e(?:,? (?:version )?1\.1)?"),
    ("odbl", "database", r"open (?:data commons open )?database licen[sc]e"),
    ("cc0-1.0", "cc0", r"cc0(?:[ -]?1\.0)?(?: universal)?"),
    ("cc-by-nc-nd", "cc", r"cc[ -]by-nc-nd(?:[ -][1234]\.[05])?"),
    ("cc-by-nc-sa", "cc", r"cc[ -]by-nc-sa(?:[ -][1234]\.[05])?"),
    ("cc-by-nc", "cc", r"cc[ -]by-nc(?:[ -][1234]\.[05])?"),
    ("cc-by-nd", "cc", r"cc[ -]by-nd(?:[ -][1234]\.[05])?"),
    ("cc-by-sa", "cc", r"cc[ -]by-sa(?:[ -][1234]\.[05])?"),
    ("cc-by", "cc", r"cc[ -]by(?:[ -][1234]\.[05])?"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution[- ]non-?commercial[- ]share-?alike(?: [1234]\.[05])?"),
    ("cc-by-nc", "creative", r"creative commons attribution[- ]non-?commercial(?: [1234]\.[05])?"),
    ("cc-by-sa", "creative", r"creative commons attribution[- ]share-?alike(?: [1234]\.[05])?"),
    ("cc-by", "creative", r"creative commons attribution(?: [1234]\.[05])?"),
    ("proprietary", "reserved", r"all rights reserved"),
]

#: White space and the comment marks beside it, as they stand where a statement is wrapped.
WRAP = r"(?:[\s\u00a0]++|(?<=[\s\u00a0])(?:[*/#;%!>|]++|--++|<!--++))++"
#: A text without any of these makes no statement.
HINTS = [r"licen[sc]e", r"rights reserved", r"spdx", r"gpl", r"creative commons", r"cc0", r"wtfpl", r"cddl", r"(?<![0-9a-z])cc by", r"hereby granted", r"redistribution and use", r"endorse or promote", r"unencumbered software", r"must not be misrepresented", r"advertising materials mentioning", r"free software foundation"]

#: SPDX identifiers by label; ``-only``, ``-or-later`` and ``+`` may follow. Others are their own label.
SPDX_LABELS = {
    "gpl": ["gpl-1.0"], "lgpl": ["lgpl-2.0"], "gfdl": ["gfdl-1.1", "gfdl-1.2", "gfdl-1.3"], "mpl": ["mpl-1.0"], "epl": ["epl-1.0"],
    "cddl": ["cddl-1.0", "cddl-1.1"], "eupl": ["eupl-1.0", "eupl-1.1", "eupl-1.2"], "artistic": ["artistic-1.0", "artistic-1.0-perl"],
    "psf": ["psf-2.0", "python-2.0"], "odbl": ["odbl-1.0"],
    **{cc: [f"{cc}-{version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")] for cc in ("cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd")},
    **{own: [own] for own in (
        "mit", "mit-0", "0bsd", "bsd-2-clause", "bsd-3-clause", "bsd-4-clause", "isc", "apache-1.1", "apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0",
        "agpl-3.0", "mpl-1.1", "mpl-2.0", "epl-2.0", "artistic-2.0", "zlib", "bsl-1.0", "unlicense", "wtfpl", "ofl-1.1", "cc0-1.0",
    )},
}
#: What stands before an identifier: the tag and, in an expression, other identifiers.
SPDX_TAG = r"(?<=spdx-license-identifier ?: ?\({0,3}" + 8 * r"(?:[\w.+-]{1,40}\){0,3} (?:and|or|with) \({0,3})?" + ")"

#: Label, keyword and characteristic sentence of licence texts that need not name themselves.
SENTENCES = [
    ("mit", "hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation"),
    ("bsl-1.0", "hereby", r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("isc", "hereby", r"permission to use, copy, modify,? (?:and/or|and|or) distribute this software for any purpose with or without fee is hereby granted, provided that"),
    ("0bsd", "hereby", r"permission to use, copy, modify,? (?:and/or|and|or) distribute this software for any purpose with or without fee is hereby granted(?=\.)"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-3-clause", "endorse", r"neither the names? of .{1,200}? may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "applicable", r"unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an .?as is.? basis"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    *[
        (f"{label}-{version}", "redistribute", rf"redistribute it and/or modify it under the terms of the gnu {name}general public license(?:,?| as published by the free software foundation[,;:]?) (?:either )?version {version.removesuffix('.0')}(?:\.0)?")
        for label, name, versions in (("gpl", "", ("2.0", "3.0")), ("lgpl", "lesser ", ("2.1", "3.0")), ("agpl", "affero ", ("3.0",)))
        for version in versions
    ],
]

#: How a licence may be named: surrounding words, and how sure a match makes us.
FRAMES = [
    (r"(?:this|the) \w+ (?:is|are) (?:licen[sc]ed|released|distributed|made available) under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{}", 1.0),
    (r"(?:licen[sc]ed|released|distributed|published|available) under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{}", 0.95),
    (r"(?:subject to|governed by|covered by|in accordance with) (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{}", 0.9),
    (r"(?:see|read|copy of) (?:the )?{}", 0.8),
    (r"{}", 0.7),
]


def signature_rules(spark: SparkSession) -> DataFrame:
    """All rules in order of priority: SPDX identifiers, sentences of licence texts, and every
    licence name in every frame."""
    rules = [
        ("spdx", label, rf"(?<![\w.+-])(?={re.escape(name)}){SPDX_TAG}{re.escape(name)}" + r"(?:-only|-or-later|\+)?(?![\w+-]|\.\w)", 1.0)
        for label, names in SPDX_LABELS.items()
        for name in names
    ]
    rules += [(keyword, label, r"(?<![\w-])" + sentence, 1.0) for label, keyword, sentence in SENTENCES]
    rules += [
        (keyword, label, r"(?<![\w-])" + frame.format(name) + r"(?![\w-])", sure)
        for frame, sure in FRAMES
        for label, keyword, name in NAMES
    ]
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rules)], "rule int, keyword string, label string, pattern string, sure double")


def rule_matches(texts: DataFrame, rules: DataFrame) -> DataFrame:
    """Surviving matches (``key``, ``label``, ``sure``, ``start``, ``end``) in lower-case texts
    (distinct ``key``, ``text``)."""
    keywords = "|".join(sorted({"spdx", *(k for _, k, _ in NAMES + SENTENCES)}, key=len, reverse=True))
    present = F.array_distinct(F.regexp_extract_all("text", F.lit(keywords), F.lit(0)))
    tried = texts.withColumn("keyword", F.explode(present)).join(rules, "keyword")
    tried = tried.withColumn("hits", F.regexp_extract_all("text", F.col("pattern"), F.lit(0))).where(F.size("hits") > 0)
    gaps = F.split("text", F.col("pattern"), F.lit(-1))
    sized = F.transform(F.arrays_zip(gaps.alias("gap"), F.col("hits").alias("hit")), lambda p: F.struct(F.char_length(p["gap"]).alias("gap"), F.char_length(p["hit"]).alias("hit")))
    each = tried.select("key", "rule", "label", "sure", F.posexplode(sized).alias("i", "p")).where("p.hit IS NOT NULL")
    so_far = Window.partitionBy("key", "rule").orderBy("i")
    spans = each.withColumn("end", F.sum(F.col("p.gap") + F.col("p.hit")).over(so_far)).withColumn("start", F.col("end") - F.col("p.hit"))
    inside = Window.partitionBy("key").orderBy("start", F.desc("end"), "rule")
    reach = F.max("end").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    outer = spans.withColumn("reach", reach).where("reach IS NULL OR end > reach")
    before, after = F.lag(F.struct("rule", "end")).over(inside), F.lead(F.struct("rule", "start")).over(inside)
    touching = outer.withColumns({"before": before, "after": after})
    kept = touching.where("NOT coalesce(before.end > start AND before.rule < rule, false) AND NOT coalesce(after.start < end AND after.rule < rule, false)")
    return kept.select("key", "label", "sure", "start", "end")


def _phrase_places(words: Column) -> Column:
    """(start, label) of every phrase, by word position."""

    def places(w: Column) -> Column:
        found = []
        for phrase, label in PHRASES.items():
            parts = F.array(*[F.lit(p) for p in phrase.split()])
            n = len(phrase.split())
            starts = F.filter(F.sequence(F.lit(0), F.greatest(F.size(w) - n, F.lit(0))), lambda i: F.slice(w, i + 1, n) == parts)
            found.append(F.transform(starts, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label"))))
        return F.concat(*found)

    return let(words, places)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """One row per document with what its whole text says about licences.

    Texts are NULL-safe: a NULL text has no words. Equal texts are scanned once. ``score``
    is the surest statement found, 1 for a fixed phrase and 0 for none.
    """
    spark = documents.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    hint = text.rlike("(?i)" + "|".join(HINTS).replace(" ", BETWEEN))
    counted = documents.select(
        "doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        F.when(hint, F.sha2(text, 256)).otherwise(F.xxhash64("doc_id").cast("string")).alias("key"),
    )
    hinted = documents.where(hint).select(F.sha2(text, 256).alias("key"), lower_ascii(text).alias("text")).dropDuplicates(["key"])
    hinted = scratch_table(hinted, "license-texts")
    unwrapped = hinted.withColumn("text", F.regexp_replace("text", WRAP, " "))
    by_rule = rule_matches(unwrapped, signature_rules(spark)).groupBy("key").agg(F.collect_set("label").alias("rule_labels"), F.max("sure").alias("sure"))
    places = _phrase_places(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    scanned = hinted.select("key", places.alias("places")).join(by_rule, "key", "left")
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    starts = F.transform("places", lambda p: p["start"])
    found = scanned.select(
        "key", F.size("places").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("rule_labels", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("sure", F.lit(0.0))).alias("score"),
    )
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return counted.join(found, "key", "left").drop("key").fillna(none)
