"""License recognition: known sentences become identifiers, and sequences of identifiers match rules."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import read_table

_LATER = "(?: only| or(?: at your option)?(?: any)? later(?: version)?)?"


def _version(number: str) -> str:
    return f"(?:version |v(?: )?)?{number}"


#: Short name of each license: (license, how notices name it).  Like all patterns here, in normalised words.
NAMES = {
    "apache": ("Apache-2.0", f"apache(?: software)?(?: license)? {_version('2(?: 0)?')}(?: license)?"),
    "mit": ("MIT", "(?:mit|expat)(?: license)?(?: mit)?"),
    "isc": ("ISC", "isc(?: license)?"),
    "bsd2": ("BSD-2-Clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?"),
    "bsd3": ("BSD-3-Clause", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: license)?"),
    "gpl2": ("GPL-2.0", f"(?:gnu general public license|(?:gnu )?gpl) ?{_version('2(?: 0)?')}{_LATER}"),
    "gpl3": ("GPL-3.0", f"(?:gnu general public license|(?:gnu )?gpl) ?{_version('3(?: 0)?')}{_LATER}"),
    "lgpl2": ("LGPL-2.0", f"(?:gnu library general public license|(?:gnu )?lgpl) ?{_version('2(?: 0)?')}{_LATER}"),
    "lgpl21": ("LGPL-2.1", f"(?:gnu lesser general public license|(?:gnu )?lgpl) ?{_version('2 1')}{_LATER}"),
    "lgpl3": ("LGPL-3.0", f"(?:gnu lesser general public license|(?:gnu )?lgpl) ?{_version('3(?: 0)?')}{_LATER}"),
    "agpl3": ("AGPL-3.0", f"(?:gnu affero general public license|(?:gnu )?agpl) ?{_version('3(?: 0)?')}{_LATER}"),
    "mpl11": ("MPL-1.1", f"(?:mozilla public license|mpl) ?{_version('1 1')}"),
    "mpl2": ("MPL-2.0", f"(?:mozilla public license|mpl) ?{_version('2(?: 0)?')}"),
    "epl2": ("EPL-2.0", f"(?:eclipse public license|epl) ?{_version('2(?: 0)?')}"),
    "boost": ("BSL-1.0", f"boost software license {_version('1 0')}"),
    "zlib": ("Zlib", "zlib(?: license)?"),
    "unlicense": ("Unlicense", "unlicense"),
    "cc0": ("CC0-1.0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: license)?"),
} | {
    f"cc-{'-'.join(short)}": (f"CC-{'-'.join(short).upper()}-4.0",
                              f"(?:cc {' '.join(short)}|creative commons {long}) 4 0(?: international)?(?: license)?")
    for short, long in (
        (("by",), "attribution"), (("by", "sa"), "attribution share(?: )?alike"),
        (("by", "nd"), "attribution no(?: )?deriv(?:ative)?s"), (("by", "nc"), "attribution non(?: )?commercial"),
        (("by", "nc", "sa"), "attribution non(?: )?commercial share(?: )?alike"),
        (("by", "nc", "nd"), "attribution non(?: )?commercial no(?: )?deriv(?:ative)?s"))
}


def _gnu(name: str, number: str) -> str:
    """The grant of the GNU licenses, with the version before or after the publisher."""
    return (f"you can redistribute it and or modify it under the terms of (?:the )?(?:{name} version {number} as published "
            f"by the free software foundation|{name} as published by the free software foundation (?:either )?version "
            f"{number}(?: of the license)?(?: or at your option any later version)?)")


#: Sentences of license texts and standard headers: (identifier, license it states alone or None, pattern).
#: `*` stands for up to twelve words, such as the name of a holder.
SENTENCES = [
    ("apache-title", "Apache-2.0", "apache license version 2 0 january 2004"),
    ("apache-compliance", None, "you may not use this file except in compliance with the license"),
    ("mit-grant", "MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software"
     "(?: and associated documentation files(?: the software)? to deal in the software without restriction including "
     "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the "
     "software and to permit persons to whom the software is furnished to do so subject to the following conditions)?"),
    ("isc-grant", "ISC", "permission to use copy modify and(?: or)? distribute this software for any purpose with or "
     "without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("0bsd-grant", "0BSD", "permission to use copy modify and(?: or)? distribute this software for any purpose with or "
     "without fee is hereby granted"),
    ("bsd-conditions", None, "redistribution and use in source and binary forms with or without modification are "
     "permitted provided that the following conditions are met"),
    ("bsd-source", None, "redistributions of source code must retain the above copyright notice this list of conditions "
     "and the following disclaimer"),
    ("bsd-binary", None, "redistributions in binary form must reproduce the above copyright notice this list of conditions "
     "and the following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd-advertising", None, "all advertising materials mentioning features or use of this software must display the "
     "following acknowledge?ment"),
    ("bsd-names", None, "(?:neither the names? of * nor the names of (?:its|their|any) contributors may|the names? of * may "
     "not) be used to endorse or promote products derived from this software without specific prior written permission"),
    ("gpl2-title", "GPL-2.0", "gnu general public license version 2 june 1991"),
    ("gpl2-grant", "GPL-2.0", _gnu("gnu general public license", "2")),
    ("gpl3-title", "GPL-3.0", "gnu general public license version 3 29 june 2007"),
    ("gpl3-grant", "GPL-3.0", _gnu("gnu general public license", "3")),
    ("lgpl2-title", "LGPL-2.0", "gnu library general public license version 2 june 1991"),
    ("lgpl2-grant", "LGPL-2.0", _gnu("gnu (?:library|lesser) general public license", "2")),
    ("lgpl21-title", "LGPL-2.1", "gnu lesser general public license version 2 1 february 1999"),
    ("lgpl21-grant", "LGPL-2.1", _gnu("gnu lesser general public license", "2 1")),
    ("lgpl3-title", "LGPL-3.0", "gnu lesser general public license version 3 29 june 2007"),
    ("lgpl3-grant", "LGPL-3.0", _gnu("gnu lesser general public license", "3")),
    ("agpl3-title", "AGPL-3.0", "gnu affero general public license version 3 19 november 2007"),
    ("agpl3-grant", "AGPL-3.0", _gnu("gnu affero general public license", "3")),
    ("mpl11-title", "MPL-1.1", "mozilla public license version 1 1"),
    ("mpl11-header", "MPL-1.1", "the contents of this file are subject to the mozilla public license version 1 1(?: the license)?"),
    ("mpl2-title", "MPL-2.0", "mozilla public license version 2 0"),
    ("mpl2-header", "MPL-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl2-title", "EPL-2.0", "eclipse public license v 2 0"),
    ("epl2-header", "EPL-2.0", "this program and the accompanying materials are made available under the terms of the "
     "eclipse public license (?:v )?2 0(?: which (?:is available at|accompanies this distribution) *)?"),
    ("boost-title", "BSL-1.0", "boost software license version 1 0 august 17th 2003"),
    ("zlib-grant", "Zlib", "permission is granted to anyone to use this software for any purpose including commercial "
     "applications and to alter it and redistribute it freely subject to the following restrictions"),
    ("unlicense-grant", "Unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc0-title", "CC0-1.0", "cc0 1 0 universal"),
    ("reserved", "proprietary", "all rights reserved"),
]
for _key, (_license, _name) in NAMES.items():
    SENTENCES += [
        (f"{_key}-notice", _license, r"(?:(?:this|the) (?:\S+ ){1,4}is )?(?:dual )?(?:licensed|released|distributed|(?:made )?"
         rf"available|provided) under (?:the )?(?:terms of )?(?:the )?{_name}(?: the license)?(?: see *)?"),
        (f"{_key}-spdx", _license, "spdx license identifier " + re.sub(r"[^a-z0-9]+", " ", _license.lower()) + _LATER),
    ]

#: (license, sentence identifiers that must follow one another); the longest match at a place wins.
RULES = [
    ("Apache-2.0", ("apache-notice", "apache-compliance")),
    ("MIT", ("mit-notice", "mit-grant")),
    ("MPL-1.1", ("mpl11-header", "apache-compliance", "reserved")),
    ("MPL-1.1", ("mpl11-header", "apache-compliance")),
    ("BSD-4-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-4-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-advertising")),
    ("BSD-3-Clause", ("bsd-conditions", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-conditions", "bsd-source", "bsd-binary")),
    *((name, (identifier,)) for identifier, name, _ in SENTENCES if name),
]


def _words(pattern: str) -> str:
    """A sentence pattern as a regular expression whose words may stand on several lines."""
    return pattern.replace(" *", r"(?: \S+){1,12}").replace(" ?", "(?: )?").replace(" ", r"\s+")


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order.

    Sentences start and end at a line break or at a mark followed by a space, and
    may be wrapped over lines.  They are compared in lower case with every run of
    other characters, such as comment marks, as one space.
    """
    marked = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\r|[.;:!?](?=\s)", "\n")
    plain = F.concat(F.lit("\n"), F.regexp_replace(marked, r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"))
    anything = "|".join(_words(pattern) for _, _, pattern in SENTENCES)
    found = F.regexp_extract_all(plain, F.lit(rf"\n ?({anything})(?= ?\n)"), F.lit(1))

    def identifier(sentence: Column) -> Column:
        return F.coalesce(*(F.when(sentence.rlike(f"^(?:{_words(pattern)})$"), F.lit(name)) for name, _, pattern in SENTENCES))

    return F.transform(found, identifier)


def find_licenses(docs: DataFrame) -> DataFrame:
    """`docs` with sentence_ids and licenses (distinct, sorted); columns of those names are replaced.

    A text that is null or has no known sentence has empty lists.  Reserved
    rights that a license directly follows belong to its copyright line.
    """
    names = {" ".join(rule): name for name, rule in RULES}
    rules = "|".join(sorted(names, key=lambda rule: -rule.count(" ")))
    known = F.create_map(*(F.lit(x) for pair in names.items() for x in pair))
    found = docs.withColumn("sentence_ids", sentence_ids(F.col("text")))
    matches = F.regexp_extract_all(F.array_join("sentence_ids", " "), F.lit(rf"(?<!\S)(?:reserved )*({rules})(?!\S)"), F.lit(1))
    return found.withColumn("licenses", F.array_sort(F.array_distinct(F.transform(matches, lambda m: F.element_at(known, m)))))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document states."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_licenses(docs).select("doc_id", "sentence_ids", "licenses")
