"""Licences that documents state, recognised sentence by sentence.

Texts are cut into sentences and brought to a plain form.  Known licence sentences have
identifiers; the identifiers that a document contains, in order, are matched against rules, each a
sequence of identifiers.  A longer rule takes precedence over a shorter one with the same words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelink.llm.tables import saved, text_of
from pricelink.sources.tables import read_table

# How texts say under which licence something is, and what may follow its name.
UNDER = "((this|the|our|all) {x} (is|are) |it is )?(dual )?(licensed|released|distributed|available|published) under (the |an? )?(terms of (the )?)?"
MORE = "( license)?( version)?( {v})?( license)?( (see|for|to|and|or|by|in|which|copyright) {x}| the license)?"
# Licence sentences by identifier, in plain form: small letters and digits, single spaces.  {v}
# stands for a version number and {x} for any words.
SENTENCES = {
    "apache-licensed": UNDER + "(apache|asl)" + MORE,
    "apache-foundation": "the asf licenses this {x} under the apache license" + MORE,
    "apache-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at( {x})?",
    "apache-warranty": "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis( {x})?",
    "mit-title": "(the )?mit license( mit)?",
    "mit-licensed": UNDER + "(mit|expat)( x11)?" + MORE,
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software {x}",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind {x}",
    "isc-title": "(the )?isc license( isc)?",
    "isc-licensed": UNDER + "isc" + MORE,
    "isc-grant": "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted {x}",
    "bsd-licensed": UNDER + "((new|modified|simplified|[23] clause) )?bsd( [23] clause)?" + MORE,
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted {x}",
    "bsd-source": "(1 )?redistributions of source code must retain the above copyright notice {x}",
    "bsd-binary": "(2 )?redistributions in binary form must reproduce the above copyright notice {x}",
    "bsd-names": "(3 )?neither the name of {x} nor the names of {x}",
    "gpl-licensed": UNDER + "(gnu )?(general public license|gpl)(v[0-9]+)?" + MORE,
    "gpl-free": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license {x}",
    "free-software": "({x} )?is free software",
    "gpl-terms": "you can redistribute it and or modify it under the terms of the gnu general public license( {x})?",
    "lgpl-terms": "you can redistribute it and or modify it under the terms of the gnu (lesser|library) general public license( {x})?",
    "agpl-terms": "you can redistribute it and or modify it under the terms of the gnu affero general public license( {x})?",
    "lgpl-licensed": UNDER + "(gnu )?(lesser general public license|lgpl)(v[0-9]+)?" + MORE,
    "agpl-licensed": UNDER + "(gnu )?(affero general public license|agpl)(v[0-9]+)?" + MORE,
    "mpl-licensed": "((this|the) {x} is )?(licensed|released|distributed|available|subject) (under|to) the (terms of the )?(mozilla public license|mpl)( {x})?",
    "cc-nc": UNDER + "(cc|creative commons) (by|attribution) (nc|noncommercial|non commercial)( {x})?",
    "cc-nd": UNDER + "(cc|creative commons) (by|attribution) (nd|noderivatives|no derivatives)( {x})?",
    "cc-sa": UNDER + "(cc|creative commons) (by|attribution) (sa|sharealike|share alike)( {x})?",
    "cc-by": UNDER + "(cc|creative commons) (by|attribution)( {v})?( international)?" + MORE,
    "cc-zero": "(this {x} is )?(licensed|released|distributed|dedicated) (under|to) (cc0|the public domain)( {x})?",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "unlicensed": UNDER + "unlicense" + MORE,
    "reserved": "({x} )?all rights reserved",
}
# Short names by which files state a licence in a comment, each with the sentence of the same licence.
TAGS = {
    "mit": "mit-licensed", "apache 2 0": "apache-licensed", "isc": "isc-licensed", "bsd [0-9] clause": "bsd-licensed", "gpl {x}": "gpl-licensed",
    "lgpl {x}": "lgpl-licensed", "agpl {x}": "agpl-licensed", "mpl {x}": "mpl-licensed", "cc by {v}": "cc-by", "cc by sa {x}": "cc-sa", "cc by nd {x}": "cc-nd",
    "cc by nc {x}": "cc-nc", "cc0 1 0": "cc-zero", "unlicense": "unlicensed",
}
RESERVED = "all-rights-reserved"  # says something only where no licence is granted
# Licence, what it allows, and its sentences in order; the first rule that matches at a place wins.
RULES = (
    ("Apache-2.0", "permissive", ("apache-licensed", "apache-use", "apache-copy", "apache-warranty")),
    ("Apache-2.0", "permissive", ("apache-foundation", "apache-use", "apache-copy", "apache-warranty")),
    ("Apache-2.0", "permissive", ("apache-foundation",)),
    ("Apache-2.0", "permissive", ("apache-licensed",)),
    ("MIT", "permissive", ("mit-grant", "mit-notice", "mit-warranty")),
    ("MIT", "permissive", ("mit-grant", "mit-notice")),
    ("MIT", "permissive", ("mit-licensed",)),
    ("MIT", "permissive", ("mit-title",)),
    ("ISC", "permissive", ("isc-grant",)),
    ("ISC", "permissive", ("isc-licensed",)),
    ("ISC", "permissive", ("isc-title",)),
    ("BSD-3-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", "permissive", ("bsd-licensed",)),
    ("GPL", "copyleft", ("gpl-free",)),
    ("GPL", "copyleft", ("free-software", "gpl-terms")),
    ("LGPL", "copyleft", ("free-software", "lgpl-terms")),
    ("AGPL", "copyleft", ("free-software", "agpl-terms")),
    ("GPL", "copyleft", ("gpl-licensed",)),
    ("LGPL", "copyleft", ("lgpl-licensed",)),
    ("AGPL", "copyleft", ("agpl-licensed",)),
    ("MPL", "copyleft", ("mpl-licensed",)),
    ("CC-BY-NC", "restricted", ("cc-nc",)),
    ("CC-BY-ND", "restricted", ("cc-nd",)),
    ("CC-BY-SA", "copyleft", ("cc-sa",)),
    ("CC-BY", "permissive", ("cc-by",)),
    ("CC0-1.0", "permissive", ("cc-zero",)),
    ("Unlicense", "permissive", ("unlicense",)),
    ("Unlicense", "permissive", ("unlicensed",)),
    (RESERVED, "restricted", ("reserved",)),
)
# Every known sentence holds one of these words, so other texts need not be cut up.
KEYWORDS = r"(?i)licen[cs]e|licensed|released|distribut|permission|copyright|warranty|rights\s+reserved|neither the name|dedicated|subject\s+to|free\s+software|public\s+domain|(released|available|published)\s+under"
# How sentences start that may run over several lines.
STARTS = ("^(this|it is|our|licensed|released|distributed|available|dedicated|subject|you (may|can)|unless required|permission (is|to)|the |"
          "([123] )?(redistribution|neither the name)|all rights)")


LINES = 20  # lines that the known words of a sentence may take
_TAG = r"(?i)SPDX-License-Identifier:\s*"


def _pattern(sentence: str) -> str:
    return "^" + sentence.replace("{v}", r"v?[0-9]+( [0-9]+)*").replace("{x}", r"[^ ].*") + "$"


def _identifier(sentence: Column) -> Column:
    """The identifier of a licence sentence, null for any other sentence."""
    tagged = F.when(sentence.contains("spdx license identifier"), F.coalesce(*[
        F.when(sentence.rlike(_pattern("({x} )?spdx license identifier " + tag)), F.lit(k)) for tag, k in TAGS.items()]))
    return F.coalesce(tagged, *[F.when(sentence.rlike(_pattern(p)), F.lit(k)) for k, p in SENTENCES.items()])


def _with(value: Column, f: Callable[[Column], Column]) -> Column:
    """``f(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), f), 1)


def _plain(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}0-9]+", " "))


def _of_lines(lines: Column) -> Column:
    """Identifiers of the licence sentences in ``lines`` (``line``, ``id`` of a line that is one by
    itself); others run from the start of a line to the next such line, or over ``LINES`` lines."""
    def of_line(x: Column, i: Column) -> Column:
        following = F.array_position(F.transform(F.slice(lines, i + 2, LINES - 1), lambda y: y["id"].isNotNull()), True).cast("int")
        length = F.when(following > 0, following).otherwise(LINES)
        joined = F.array_join(F.transform(F.slice(lines, i + 1, length), lambda y: y["line"]), " ")
        return F.coalesce(x["id"], F.when(x["line"].rlike(STARTS), _with(joined, _identifier)))

    return F.filter(F.transform(lines, of_line), lambda k: k.isNotNull())


def _of_piece(piece: Column) -> Column:
    """Identifiers of the licence sentences in text without full stops, colons and empty lines."""
    lines = F.transform(F.transform(F.split(piece, "\n"), _plain), lambda s: F.struct(
        s.alias("line"), F.when(s.rlike(KEYWORDS), _identifier(s)).alias("id")))
    whole = F.filter(F.transform(F.array(_plain(piece)), _identifier), lambda k: k.isNotNull())
    several = _with(lines, _of_lines)
    return F.when(~piece.contains("\n"), whole).otherwise(_with(F.struct(whole.alias("whole"), several.alias("several")), lambda x: F.when(
        (F.size(x["whole"]) > 0) & (F.size(x["several"]) < 2), x["whole"]).otherwise(x["several"])))


def _known(text: Column) -> Column:
    """Identifiers of the licence sentences of ``text`` in order."""
    pieces = F.filter(F.split(F.regexp_replace(text, _TAG, "SPDX-License-Identifier "), r"[.:;]+(?=\s|$)|\n\s*\n"), lambda s: s.rlike(KEYWORDS))
    return F.flatten(F.transform(pieces, _of_piece))


def licences(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``sentences`` (identifiers of its licence sentences in
    order), ``licences`` (what the rules make of them), and ``use``: the strictest of restricted,
    copyleft and permissive, or none.  Reserved rights restrict only texts that state no licence.

    Sentences end at full stops, colons, semicolons and empty lines.  Between two such ends, licence
    sentences may also stand in lines of their own.
    """
    text = text_of(docs)
    none = F.expr("CAST(array() AS ARRAY<STRING>)")
    known = saved(docs.select("doc_id", F.coalesce(F.when(text.rlike(KEYWORDS), _known(text)), none).alias("sentences")))
    # Identifiers joined by commas; each rule replaces its sequence by its own number.
    row = F.concat(F.lit(","), F.array_join("sentences", ",,"), F.lit(","))
    for i, (_, _, sequence) in enumerate(RULES):
        row = F.replace(row, F.lit("," + ",,".join(sequence) + ","), F.lit(f"<{i}>"))
    hits = F.array_distinct(F.transform(F.regexp_extract_all(row, F.lit("<([0-9]+)>"), F.lit(1)), lambda i: i.cast("int")))
    name = F.array(*[F.lit(n) for n, _, _ in RULES])
    use = F.array(*[F.lit(u) for _, u, _ in RULES])
    found = known.withColumn("hits", hits)
    granted = F.filter("hits", lambda i: F.element_at(name, i + 1) != RESERVED)
    uses = F.transform(F.when(F.size(granted) > 0, granted).otherwise(F.col("hits")), lambda i: F.element_at(use, i + 1))
    return found.select(
        "doc_id", "sentences", F.array_distinct(F.transform("hits", lambda i: F.element_at(name, i + 1))).alias("licences"),
        F.coalesce(*[F.when(F.array_contains(uses, u), u) for u in ("restricted", "copyleft", "permissive")], F.lit("none")).alias("use"))


def licences_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that the texts of the ``documents`` table state."""
    return licences(read_table(spark, folder, "documents"))
