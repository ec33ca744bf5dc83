"""Recognise licences in texts by their sentences.

A text is split into sentences, each normalised to lower-case words. Sentences
of known licences have identifiers; the rest are passed over. Ordered rules
then name a licence for each sequence of identifiers. An earlier rule uses up its
sentences, so the rule of a full licence stands before that of a part of it.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.common import read_columns

#: Known sentences in normal form, by identifier.
SENTENCES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as_is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd_names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache_use": "you may not use this file except in compliance with the license",
    "public_domain": "this is free and unencumbered software released into the public domain",
    "all_rights": "all rights reserved",
}
#: Copyleft notices: identifier, licence, version. The version is in the sentence of the grant or, after a semicolon, in the next.
VERSIONED = {
    "GPL-2.0-or-later": ("general", "2"),
    "GPL-3.0-or-later": ("general", "3"),
    "LGPL-2.0-or-later": ("library general", "2"),
    "LGPL-2.1-or-later": ("lesser general", "2.1"),
    "LGPL-3.0-or-later": ("lesser general", "3"),
    "AGPL-3.0-or-later": ("affero general", "3"),
}
#: Licences that one-sentence declarations name, after an opening such as "Licensed under the".
NAMES = {
    "MIT": ["mit license", "mit licence"],
    "ISC": ["isc license"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license"],
    "Apache-2.0": ["apache license version 2.0", "apache license 2.0", "apache license version 2.0 the license"],
    "GPL-2.0": ["gnu general public license version 2", "gnu general public license version 2.0"],
    "GPL-3.0": ["gnu general public license version 3", "gnu general public license version 3.0"],
    "LGPL-2.1": ["gnu lesser general public license version 2.1"],
    "LGPL-3.0": ["gnu lesser general public license version 3", "gnu lesser general public license version 3.0"],
    "AGPL-3.0": ["gnu affero general public license version 3", "gnu affero general public license version 3.0"],
    "MPL-2.0": ["mozilla public license version 2.0", "mozilla public license v. 2.0"],
}
CREATIVE_COMMONS = ["BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"], ["1.0", "2.0", "2.5", "3.0", "4.0"]
#: Ordered rules: a licence and the sentences that make it up.
RULES = [
    ("MIT", ["mit_grant", "mit_notice", "as_is"]),
    ("MIT", ["mit_grant", "mit_notice"]),
    ("ISC", ["isc_grant"]),
    ("BSD-3-Clause", ["bsd_grant", "bsd_source", "bsd_binary", "bsd_names"]),
    ("BSD-2-Clause", ["bsd_grant", "bsd_source", "bsd_binary"]),
    ("Unlicense", ["public_domain"]),
    ("Apache-2.0", ["=Apache-2.0", "apache_use"]),
    *((licence, [f"{kind.replace(' ', '_')}_grant", f"later_than_{version}"]) for licence, (kind, version) in VERSIONED.items()),
]
_OPENING = (
    r"^(?:(?:(?:this|the) (?:[a-z]+ ){1,3}is )?(?:(?:licensed|released|distributed|available) under|subject to)"
    r"|the asf licenses this file to you under) (?:the )?(?:terms of the )?"
)
#: A declaration by identifiers, such as ``(MIT OR Apache-2.0)``, and in it what is no licence.
_IDENTIFIER = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_DECLARED = rf"(?i)SPDX-License-Identifier:[ \t]*(\(*{_IDENTIFIER}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_IDENTIFIER})*)"
_EXCEPTION = rf"(?i)[ \t]+WITH[ \t]+{_IDENTIFIER}"
_NO_LICENCE = ["", "AND", "OR", "NONE", "NOASSERTION"]
#: Every known sentence has one of these words; texts without them are not split.
_HINT = r"(?i)licen[cs]|permi|redistribut|warrant|reserved|public domain|under (?:the )?cc"


def known_sentences() -> dict[str, str]:
    """Identifiers by normal form; ``=licence`` marks a sentence that names its licence by itself."""
    known = {text: key for key, text in SENTENCES.items()}
    for licence, (kind, version) in VERSIONED.items():
        grant = f"you can redistribute it and or modify it under the terms of the gnu {kind} public license as published by the free software foundation"
        known[grant] = f"{kind.replace(' ', '_')}_grant"
        for later in (f"either version {version} of the license or at your option any later version", f"either version {version} or at your option any later version"):
            known[later] = f"later_than_{version}"
            known[f"{grant} {later}"] = f"={licence}"
    known |= {f"under {name}": f"={licence}" for licence, names in NAMES.items() for name in names}
    kinds, versions = CREATIVE_COMMONS
    return known | {f"under cc {kind.lower().replace('-', ' ')} {x}": f"=CC-{kind}-{x}" for kind in kinds for x in versions}


def normalised(sentence: Column) -> Column:
    """Lower-case words and version numbers with single spaces between them; a declaration's opening becomes ``under``."""
    words = F.regexp_replace(F.lower(sentence), r"[^a-z0-9.]+", " ")
    return F.regexp_replace(F.regexp_replace(words, r"^[ .]+|[ .]+$", ""), _OPENING, "under ")


def _identified(sentences: Column) -> Column:
    """The identifiers of known sentences in order, each in angle brackets."""
    known = F.create_map(*[F.lit(x) for x in chain(*known_sentences().items())])
    found = F.transform(sentences, lambda x: F.try_element_at(known, normalised(x)))
    return F.array_join(F.transform(F.array_compact(found), lambda x: F.concat(F.lit("<"), x, F.lit(">"))), "")


def _ruled(identifiers: Column) -> Column:
    for licence, sentences in RULES:
        identifiers = F.replace(identifiers, F.lit("".join(f"<{x}>" for x in sentences)), F.lit(f"<={licence}>"))
    return identifiers


def _declared(text: Column) -> Column:
    """The licences that a text declares by their SPDX identifiers."""
    stated = F.transform(F.regexp_extract_all(text, F.lit(_DECLARED), 1), lambda x: F.split(F.regexp_replace(x, _EXCEPTION, ""), r"[ \t()]+"))
    return F.filter(F.flatten(stated), lambda x: ~F.upper(x).isin(_NO_LICENCE))


def licences(text: Column) -> Column:
    """A struct of the ``licences`` in a text and the licence ``sentences`` that no rule used, both arrays in order.

    Sentences end at a stop before white space, other than that of "v. 2.0", or at
    an empty line. Each line is also read by itself, for declarations that stand
    between lines without stops, and SPDX identifiers are taken as they are. A null or empty text, or one without a licence, gives empty arrays.
    """
    ends = r"(?<!\b[vV])[.;:!?]+(?=\s|$)|\n\s*\n"
    sentences = _ruled(_identified(F.split(text, ends)))
    lines = _ruled(_identified(F.split(text, rf"{ends}|\n")))
    named = lambda x: F.regexp_extract_all(x, F.lit("<=([^>]+)>"), 1)
    left = F.regexp_extract_all(sentences, F.lit("<([^=>]+)>"), 1)
    none = F.array().cast("array<string>")
    found = F.struct(F.array_union(F.array_union(named(sentences), named(lines)), _declared(text)).alias("licences"), left.alias("sentences"))
    return F.when(text.rlike(_HINT), found).otherwise(F.struct(none.alias("licences"), none.alias("sentences")))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document states, and licence sentences that belong to none of them."""
    docs = read_columns(spark, root, "documents", "doc_id", "text")
    return docs.select("doc_id", licences(F.col("text")).alias("found")).select(
        "doc_id", F.size("found.licences").cast("long").alias("n_licences"), "found.licences", "found.sentences"
    )
