"""Licence notices: known sentences become identifiers, and ordered rules over them name the licence.

Texts are lower-cased and stripped of line breaks, comment marks and all
punctuation but the full stops between sentences, then searched for the notice
and grant sentences of common licences.  The identifiers found in a text, in
order, are matched against licence rules, most specific first.  Titles that fill
lines of their own and SPDX tags name their licence outright.  All of it is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sources.tables import read_table

_UNDER = (r"(?:this (?:work|program|file|software|text) is )?(?<!not )(?:licen[sc]ed|released|distributed|(?:made )?available"
          r"|redistribute it and or modify it|redistributed and or modified) under (?:the terms (?:and conditions )?of )?")
# A version counts only right behind the notice it belongs to, where the last match ended.
_VERSION = r"\G (?:as published by the free software foundation )?(?:either )?(?:version |v ?)"
_LATER = r"(?: of the license)?(?: or at your option any later version| or later)?"
_CC = r"(?:a |the )?(?:cc|creative commons) (?:by|attribution)"
_CC_VERSION = r"(?: [0-9] [0-9])?"
#: Identifier and pattern of each known sentence, after normalisation; of two that fit, the first counts.
SENTENCES = {
    "gpl-notice": _UNDER + r"the gnu (?:general public license|gpl)",
    "gpl-of-version-2": _UNDER + r"version 2 of the gnu general public license",
    "gpl-of-version-3": _UNDER + r"version 3 of the gnu general public license",
    "lgpl-notice": _UNDER + r"the gnu (?:(?:lesser|library) general public license|lgpl)",
    "agpl-notice": _UNDER + r"the gnu (?:affero general public license|agpl)",
    "gpl-version-2-1": _VERSION + "2 1" + _LATER,
    "apache-version-2": r"\G version 2 0(?: the license)?",
    "gpl-version-2": _VERSION + "2(?: 0)?" + _LATER,
    "gpl-version-3": _VERSION + "3(?: 0)?" + _LATER,
    "gpl-short-2": rf"(?:{_UNDER}(?:the )?gpl ?v ?2(?: 0)?|gpl ?v ?2(?: 0)? (?:only|or later))",
    "gpl-short-3": rf"(?:{_UNDER}(?:the )?gpl ?v ?3(?: 0)?|gpl ?v ?3(?: 0)? (?:only|or later))",
    "mit-licensed": r"(?:is|are) mit licen[sc]ed",
    "apache-notice": _UNDER + r"the apache license",
    "mit-notice": _UNDER + r"the mit license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "isc-grant": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted",
    "bsd-notice": _UNDER + r"(?:the|a) (?:[23] clause |new |simplified |modified )?bsd(?: style)?(?: [23] clause)? license",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display",
    "bsd-names": r"(?:neither )?the names? of [^.]{1,300}? (?:may|must) (?:not )?be used to endorse or promote products",
    "mpl-2-notice": r"subject to the terms of the mozilla public license v(?:ersion|\.)? ?2 0",
    "mpl-1-1-notice": r"subject to the mozilla public license version 1 1",
    "epl-notice": _UNDER + r"the eclipse public license",
    "boost-notice": _UNDER + r"the boost software license",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial applications",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "cc-by-nc-sa": _UNDER + _CC + r" (?:nc|non ?commercial) (?:sa|share ?alike)" + _CC_VERSION,
    "cc-by-nc-nd": _UNDER + _CC + r" (?:nc|non ?commercial) (?:nd|no ?deriv(?:ative)?s)" + _CC_VERSION,
    "cc-by-nc": _UNDER + _CC + r" (?:nc|non ?commercial)" + _CC_VERSION,
    "cc-by-sa": _UNDER + _CC + r" (?:sa|share ?alike)" + _CC_VERSION,
    "cc-by-nd": _UNDER + _CC + r" (?:nd|no ?deriv(?:ative)?s)" + _CC_VERSION,
    "cc-by": _UNDER + _CC + _CC_VERSION,
    "no-warranty": r"provided (?:by [^.]{1,200}? )?as is (?:without (?:any )?(?:express or implied )?warranty|and any express or implied warranties)",
    "copyright": r"copyright (?:c )?(?:[^ .]+ ){0,6}?[0-9]{4}",
    "all-rights": r"all rights reserved",
}
#: Licence and the identifiers that must follow one another, most specific first.
RULES = (("AGPL-3.0", ("agpl-notice", "gpl-version-3")), ("AGPL", ("agpl-notice",)),
         ("LGPL-3.0", ("lgpl-notice", "gpl-version-3")), ("LGPL-2.1", ("lgpl-notice", "gpl-version-2-1")),
         ("LGPL-2.0", ("lgpl-notice", "gpl-version-2")), ("LGPL", ("lgpl-notice",)),
         ("GPL-3.0", ("gpl-notice", "gpl-version-3")), ("GPL-3.0", ("gpl-of-version-3",)),
         ("GPL-2.0", ("gpl-notice", "gpl-version-2")), ("GPL-2.0", ("gpl-notice", "apache-version-2")),
         ("GPL-2.0", ("gpl-of-version-2",)), ("GPL-2.0", ("gpl-short-2",)), ("GPL-3.0", ("gpl-short-3",)), ("GPL", ("gpl-notice",)),
         ("Apache-2.0", ("apache-notice", "apache-version-2")), ("Apache", ("apache-notice",)),
         ("MIT", ("mit-notice",)), ("MIT", ("mit-grant",)), ("MIT", ("mit-licensed",)), ("ISC", ("isc-grant",)),
         ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising")),
         ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
         ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")), ("BSD", ("bsd-grant",)), ("BSD", ("bsd-notice",)),
         ("MPL-2.0", ("mpl-2-notice",)), ("MPL-1.1", ("mpl-1-1-notice",)), ("EPL", ("epl-notice",)),
         ("BSL-1.0", ("boost-notice",)), ("Zlib", ("zlib-grant",)), ("Unlicense", ("unlicense",)),
         ("CC-BY-NC-SA", ("cc-by-nc-sa",)), ("CC-BY-NC-ND", ("cc-by-nc-nd",)), ("CC-BY-NC", ("cc-by-nc",)),
         ("CC-BY-SA", ("cc-by-sa",)), ("CC-BY-ND", ("cc-by-nd",)), ("CC-BY", ("cc-by",)))
#: Licence and the words of its title, which may go on over the next line.
TITLES = {
    "MIT": "(?:the )?mit license(?: mit)?",
    "Apache-2.0": "apache license(?: version)? 2 0(?: january 2004)?",
    "GPL-2.0": "gnu general public license(?: version| v)? ?2(?: 0)?(?: june 1991)?",
    "GPL-3.0": "gnu general public license(?: version| v)? ?3(?: 0)?(?: 29 june 2007)?",
    "LGPL-2.1": "gnu lesser general public license(?: version| v)? ?2 1(?: february 1999)?",
    "LGPL-3.0": "gnu lesser general public license(?: version| v)? ?3(?: 0)?(?: 29 june 2007)?",
    "AGPL-3.0": "gnu affero general public license(?: version| v)? ?3(?: 0)?(?: 19 november 2007)?",
    "BSD-2-Clause": "(?:the )?bsd 2 clause(?: simplified)? license",
    "BSD-3-Clause": "(?:the )?bsd 3 clause(?: new| revised)? license",
    "ISC": "(?:the )?isc license(?: isc)?",
    "MPL-2.0": "mozilla public license(?: version)? 2 0",
    "CC0-1.0": "(?:creative commons )?cc0(?: 1 0)?(?: universal)?",
}
#: An SPDX tag and the expression that it gives.
TAG = r"(?i)spdx-license-identifier:[ \t]*([a-z0-9.+()-]+(?:[ \t]+(?:and|or|with)[ \t]+[a-z0-9.+()-]+)*)"
#: What a text without any licence is if it has these.
RESERVED = ("proprietary", ("copyright", "all-rights"))
#: A text without any of these words has no licence sentence.
HINT = "(?i)licen[sc]e|copyright|warrant|hereby|reserved|redistribution|permission|unencumbered|mozilla|gpl|cc0"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order of appearance.

    Sentences may be wrapped over lines and stand in comments; none reaches over a full stop before white space.
    """
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+", " ")
    plain = F.trim(F.regexp_replace(words, r"\.(?![ .]|$)", " "))
    known = "|".join(SENTENCES.values())
    found = F.regexp_extract_all(plain, F.lit(rf"(?:(?<![\p{{L}}\p{{N}}])|\G)(?:{known})(?![\p{{L}}\p{{N}}])"), F.lit(0))

    def name(sentence: Column) -> Column:
        found = F.lit(None).cast("string")
        for key, pattern in reversed(SENTENCES.items()):
            found = F.when(sentence.rlike(f"^(?:{pattern})$"), key).otherwise(found)
        return found

    return F.when(text.rlike(HINT), F.transform(found, name)).otherwise(F.array().cast("array<string>"))


def stated(text: Column) -> Column:
    """Names of the licences that titles and SPDX tags of a text give.

    A title counts only where nothing else stands on its lines.  Tags lose the endings that
    tell whether later versions are allowed, and exceptions to a licence.
    """
    gap, edge = r"[^\p{L}\p{N}]", r"[^\p{L}\p{N}\n]*+"
    found = []
    for licence, title in TITLES.items():
        words = title.replace(" ?", f"{gap}*+").replace(" ", f"{gap}++")
        found.append(F.when(text.rlike(rf"(?im)^{edge}(?:{words}){edge}$"), licence))
    tags = F.regexp_extract_all(text, F.lit(TAG), F.lit(1))
    listed = F.split(F.regexp_replace(F.array_join(tags, " and "), r"(?i)[()]|[ \t]+with[ \t]+[^ \t]+", ""), r"(?i)[ \t]+(?:and|or)[ \t]+")
    plain = F.transform(listed, lambda tag: F.regexp_replace(tag, r"(?i)(?:-only|-or-later|\+)$", ""))
    named = F.array_distinct(F.concat(F.array_compact(F.array(*found)), F.filter(plain, lambda tag: tag != "")))
    return F.when(text.rlike(HINT), named).otherwise(F.array().cast("array<string>"))


def licences(ids: Column) -> Column:
    """Names of the licences whose rule matches, each once.

    A rule's identifiers must follow one another directly; what a rule has used
    is not offered to the less specific ones after it.  Reserved rights alone
    make a text proprietary; most free licences begin with them too.
    """
    joined = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|"))
    found = []
    for licence, wanted in RULES:
        run = "|" + "||".join(wanted) + "|"
        found.append(F.when(joined.contains(run), licence))
        joined = F.replace(joined, F.lit(run), F.lit("|-|"))
    names = F.array_distinct(F.array_compact(F.array(*found)))
    reserved = joined.contains("|" + "||".join(RESERVED[1]) + "|")
    return F.when((F.size(names) == 0) & reserved, F.array(F.lit(RESERVED[0]))).otherwise(names)


def find_licences(docs: DataFrame, text: str = "text", name: str = "licence") -> DataFrame:
    """``docs`` with a struct ``name`` of ``sentences`` (identifiers in order), ``stated`` and ``names``.

    ``stated`` are the licences that titles and tags name, ``names`` all that were found.  Null and
    empty texts have none.  A column of ``docs`` that is called ``name`` is replaced.
    """
    nothing = F.array().cast("array<string>")
    staged = docs.withColumn(name, F.struct(F.coalesce(sentence_ids(docs[text]), nothing).alias("sentences"),
                                            F.coalesce(stated(docs[text]), nothing).alias("stated")))
    ruled, given = licences(F.col(f"{name}.sentences")), F.col(f"{name}.stated")
    names = F.when(F.size(given) == 0, ruled).otherwise(F.array_distinct(F.array_remove(F.concat(given, ruled), RESERVED[0])))
    return staged.withColumn(name, F.col(name).withField("names", names))


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence sentences and licences of every document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return find_licences(docs).select("doc_id", "licence.*")
