"""Licence scans: known sentences, then the order they come in.

A text is cut into sentences, each is normalised to lower-case words, and a
sentence that belongs to a licence gets that sentence's identifier. A rule is
an ordered list of identifiers; it names its licence where its identifiers
follow each other in the text, with other licence sentences allowed between.
Short notices ("licensed under ...") are known by the licence's name, and
identifiers in SPDX lines are taken over as they are.
Longer rules come first and use up their sentences, so a full BSD text is not
also reported as the shorter licence it contains.

All of it is SQL expressions. The sentence table is a constant of a few dozen
entries, so looking a sentence up needs no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.llm.corpus import let, read_table

#: Sentences of licence texts and notices in normalised form, each with its identifier.
SENTENCES = {
    "you may not use this file except in compliance with the license": "apache2-use",
    "you may obtain a copy of the license at": "apache2-copy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "apache2-as-is",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-keep-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-as-is",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-release",
    "gnu lesser general public license version 3 29 june 2007": "lgpl3-title",
    "version 2 of the license": "version2",
    "version 2 1 of the license": "version2.1",
    "version 3 of the license": "version3",
    "either version 2 1 of the license or at your option any later version": "version2.1-or-later",
    "either version 2 of the license or at your option any later version": "version2-or-later",
    "either version 3 of the license or at your option any later version": "version3-or-later",
}

#: Patterns of normalised sentences whose wording varies, each with its identifier.
#: The owner in the BSD clause may end in a full stop that splits the sentence, so only the words behind the name count.
PATTERNS = {
    r"^(.* )?(nor the names? of (its |their |the |any |other )*contributors|the names? of the (author|copyright holder|contributor)s?) may (not )?be used to endorse or promote products derived from this software without (specific )?prior written permission( of .*)?$": "bsd-names",
    r"^(.* )?permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies$": "isc-grant",
    r"^(.* )?permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted$": "0bsd-grant",
    r"^(.* )?this source code form is subject to the terms of the mozilla public license v(ersion)?( 2 0)?$": "mpl2-notice",
    r"^(.* )?(has|have) waived all copyright and related or neighbou?ring rights to\b": "cc0-waiver",
    r" affirmer hereby overtly fully permanently irrevocably and unconditionally waives ": "cc0-waiver",
}

#: GNU licences: SPDX name, short name, full name in notices, and version.
GNU = (
    ("AGPL-3.0", "agpl", "gnu affero general public license", "3"),
    ("LGPL-2.0", "lgpl", "gnu (?:lesser|library) general public license", "2"),
    ("LGPL-2.1", "lgpl", "gnu (?:lesser|library) general public license", "2.1"),
    ("LGPL-3.0", "lgpl", "gnu (?:lesser|library) general public license", "3"),
    ("GPL-2.0", "gpl", "gnu general public license", "2"),
    ("GPL-3.0", "gpl", "gnu general public license", "3"),
)
for _, short, name, version in GNU:
    number = version.replace(".", " ")
    terms = "^(.* )?redistribute (it )?and or modify (it )?under the terms of "
    by = "as published by the free software foundation"
    PATTERNS[f"{terms}the {name} {by}$"] = f"{short}-terms"
    PATTERNS[
        f"{terms}(version {number} of the {name} {by}|the {name} version {number} (only )?{by}|the {name} {by} (only )?version {number}( of the license)?( only)?)$"
    ] = f"{short}{version}-terms"

#: A short notice; its second group is the licence's name.
NOTICE = r"^((?:this|the) (?:[^ ]+ ){1,6}(?:is|are) )?(?:(?:made )?(?:licensed|released|distributed|available|provided) under|subject to) (?:the terms of )?(?:the |an? )?(.+?)(?: the license| which .*)?$"
#: Licence names in short notices, normalised, with the identifier of the notice.
NOTICES = {
    "mit license": "mit-notice",
    "isc license": "isc-notice",
    "unlicense": "unlicense-notice",
    "zlib license": "zlib-notice",
    "bsd 2 clause license": "bsd2-notice",
    "bsd 3 clause license": "bsd3-notice",
    "cc0 1 0": "cc0-notice",
    "cc0 1 0 universal": "cc0-notice",
    "creative commons zero v1 0 universal": "cc0-notice",
}
for stem, version, notice in (
    ("apache license", "2 0", "apache2-notice"),
    ("mozilla public license", "2 0", "mpl2-notice"),
    ("mozilla public license", "1 1", "mpl1.1-notice"),
    ("boost software license", "1 0", "boost-notice"),
    ("eclipse public license", "2 0", "epl2-notice"),
    ("gnu general public license", "2", "gpl2-notice"),
    ("gnu general public license", "3", "gpl3-notice"),
    ("gnu lesser general public license", "2 1", "lgpl2.1-notice"),
    ("gnu lesser general public license", "3", "lgpl3-notice"),
    ("gnu affero general public license", "3", "agpl3-notice"),
):
    numbers = (version,) if " " in version else (version, f"{version} 0")
    for form in (f"{stem} {mark}{number}" for number in numbers for mark in ("", "v", "version ")):
        NOTICES[form] = notice
        if stem.startswith("gnu"):
            NOTICES |= {f"{form} {later}": f"{notice}-or-later" for later in ("or later", "or any later version", "or at your option any later version")}
for short, words in (
    ("by", "attribution"),
    ("by-sa", "attribution sharealike"),
    ("by-nc", "attribution noncommercial"),
    ("by-nd", "attribution noderivatives"),
    ("by-nc-sa", "attribution noncommercial sharealike"),
    ("by-nc-nd", "attribution noncommercial noderivatives"),
):
    for form in (f"cc {short.replace('-', ' ')} 4 0", f"creative commons {words} 4 0 international license"):
        NOTICES[form] = f"cc-{short}4-notice"

#: The expression of an SPDX line, and the deprecated GNU names with their present form.
SPDX_NAME = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.:+-]*[A-Za-z0-9+])?\)*"
SPDX = rf"(?i:SPDX-License-Identifier):[ \t]*({SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_NAME})*)"
SPDX_OLD = ((r"^([AL]?GPL-\d\.\d)\+$", "$1-or-later"), (r"^([AL]?GPL-\d\.\d)$", "$1-only"))

#: Licence names with the identifiers that must follow each other, longer rules first.
#: Where a blank joins two identifiers, nothing may stand between them.
RULES = (
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache2-notice", "apache2-use", "apache2-as-is")),
    ("MIT", ("mit-grant", "mit-keep-notice")),
    *((f"{name}-or-later", (f"{short}{v}-terms version{version}-or-later",)) for name, short, _, version in GNU for v in ("", version)),
    *((f"{name}-only", (f"{short}-terms version{version}",)) for name, short, _, version in GNU),
    *((f"{name}-only", (f"{short}{version}-terms",)) for name, short, _, version in GNU),
    *((f"{name}-or-later", (f"{short}{version}-notice-or-later",)) for name, short, _, version in GNU),
    *((f"{name}-only", (f"{short}{version}-notice",)) for name, short, _, version in GNU),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("Apache-2.0", ("apache2-notice",)),
    ("MIT", ("mit-notice",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-notice",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-2-Clause", ("bsd2-notice",)),
    ("BSD-3-Clause", ("bsd3-notice",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("MPL-1.1", ("mpl1.1-notice",)),
    ("BSL-1.0", ("boost-notice",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("Zlib", ("zlib-grant",)),
    ("Zlib", ("zlib-notice",)),
    ("Unlicense", ("unlicense-release",)),
    ("Unlicense", ("unlicense-notice",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("CC0-1.0", ("cc0-notice",)),
    *((f"CC-{kind.upper()}-4.0", (f"cc-{kind}4-notice",)) for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")),
)

#: A text without any of these words holds no known sentence and is not cut up.
MENTIONS = r"(?i)licen[sc]e|permission|redistribut|copyright|free software|warrant|unencumbered|advertising materials|under cc"
#: Sentences end at a mark followed by white space, at a list number, or at an empty line. The GNU notices
#: name their version after a semicolon or a comma, so that comma ends a sentence too. An SPDX line stays whole.
SENTENCE_END = r"(?<=[.!?:;])(?<!(?i:SPDX-License-Identifier:))\s+(?:(?:\d{1,2}|[a-z]|\*|-)[.)]?\s+)?|\n\s*\n|(?<=Foundation),\s+(?=\W*either\s)"


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with one blank between them."""
    return F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def spdx_ids(sentence: Column) -> Column:
    """``spdx:<licence>`` for each licence in the SPDX expressions of a sentence, without their exceptions."""
    expressions = F.array_join(F.regexp_extract_all(sentence, F.lit(SPDX), F.lit(1)), " AND ")
    plain = F.regexp_replace(expressions, r"\s+WITH\s+[^\s()]+|[()]", "")

    def present(name: Column) -> Column:
        for old, new in SPDX_OLD:
            name = F.regexp_replace(name, old, new)
        return F.concat(F.lit("spdx:"), name)

    return F.transform(F.filter(F.split(plain, r"\s+(?:AND|OR)\s+"), lambda n: ~n.isin("NONE", "NOASSERTION")), present)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences of a text, in order.

    A sentence that is wrapped over several lines is looked up as a whole; if
    it is unknown, its lines are looked up one by one, for notices that stand
    on a line of their own next to text without a full stop.
    """
    known, notices = (F.create_map(*[F.lit(x) for pair in t.items() for x in pair]) for t in (SENTENCES, NOTICES))

    def identify(words: Column) -> Column:
        return F.coalesce(
            F.try_element_at(known, words),
            F.try_element_at(notices, F.regexp_extract(words, NOTICE, 2)),
            *[F.when(words.rlike(p), F.lit(i)) for p, i in PATTERNS.items()],
        )

    def ids(parts: Column) -> Column:
        return F.filter(F.transform(parts, lambda s: let(normalised(s), identify)), lambda i: i.isNotNull())

    def of_words(sentence: Column) -> Column:
        return let(ids(F.array(sentence)), lambda w: F.when(F.size(w) > 0, w).otherwise(ids(F.split(sentence, "\n"))))

    def of_sentence(sentence: Column) -> Column:
        tagged = F.concat(spdx_ids(sentence), of_words(F.regexp_replace(sentence, SPDX, "")))
        return F.when(sentence.rlike(SPDX), tagged).otherwise(of_words(sentence))

    found = F.flatten(F.transform(F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(MENTIONS)), of_sentence))
    return F.when(text.rlike(MENTIONS), found).otherwise(F.array().cast("array<string>"))


def licences(ids: Column) -> Column:
    """Names of the licences whose rules a sequence of sentence identifiers fulfils, each once.

    The sequence is written as ``<a><b>``; each rule is a pattern over it, and
    what a rule has matched is taken out before the next rule looks.
    """
    rest = F.concat(F.lit(""), F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), ""))

    def step(state: Column, rule: Column) -> Column:
        return F.struct(
            F.regexp_replace(state["rest"], rule["pattern"], "").alias("rest"),
            F.when(F.regexp_like(state["rest"], rule["pattern"]), F.array_append(state["names"], rule["name"]))
            .otherwise(state["names"])
            .alias("names"),
        )

    rules = F.array(
        *[
            F.struct(F.lit(name).alias("name"), F.lit("(?:<[^>]*>)*?".join(f"<{i.replace(' ', '><')}>" for i in sequence)).alias("pattern"))
            for name, sequence in RULES
        ]
    )
    start = F.struct(rest.alias("rest"), F.array().cast("array<string>").alias("names"))
    spdx = F.transform(F.filter(ids, lambda i: i.startswith("spdx:")), lambda i: F.substring(i, 6, 1 << 30))
    names = F.aggregate(rules, start, step, lambda state: F.array_sort(F.array_union(state["names"], spdx)))
    return F.when(F.size(ids) > 0, names).otherwise(F.array().cast("array<string>"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its licence sentences in order and the licences they amount to.

    A NULL or empty text has neither.
    """
    docs = read_table(spark, data_dir, "documents")
    ids = docs.select("doc_id", sentence_ids(F.coalesce("text", F.lit(""))).alias("sentence_ids"))
    return ids.select("doc_id", "sentence_ids", licences(F.col("sentence_ids")).alias("licences"))
