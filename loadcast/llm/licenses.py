"""License scan with ordered signature rules.

Each rule is a regular expression over a text's words, with a keyword, a label and a priority.
A rule runs only on texts that hold its keyword, and only texts that hold an entry phrase, worked
out from the rules, are looked at closely. Where detections overlap, one that lies inside
a detection of the same or a higher priority is suppressed, so "GNU General Public License
version 3" isn't also reported as the unversioned license.

The rules are data: an array column of built-in functions applies them row by row, without
shuffle. Words are letters and digits of ASCII, and all other characters, lower-cased in A-Z.
"""

from __future__ import annotations

import re
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN_WORDS = WORD.replace("^", "", 1)

#: Phrases that are always reported, and their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: (label, keyword, pattern of the license's name, pattern of its short identifier). A space in a
#: pattern stands between two words,
#: and @ for any characters of one word.
NAMES = [
    ("mit", "mit", "(the )?mit( x11| expat)? licen[sc]e", "mit"),
    ("mit-0", "mit no attribution", "mit no attribution( licen[sc]e)?", "mit 0"),
    ("apache-1.1", "apache", "apache( software)? licen[sc]e( version)? 1 1", "apache 1 1"),
    ("apache-2.0", "apache", "apache( software)? licen[sc]e( version| v)? (2|2 0|v2|v2 0)", "apache 2 0"),
    ("apache", "apache", "apache( software)? licen[sc]e", "apache"),
    ("gpl-1.0", "general public", "(gnu )?general public licen[sc]e( gpl)?( version)? (1|v1)( 0)?", "gpl 1 0( only| or later)?"),
    ("gpl-2.0", "general public", "(gnu )?general public licen[sc]e( gpl)?( version)? (2|v2)( 0)?", "gpl 2 0( only| or later)?"),
    ("gpl-3.0", "general public", "(gnu )?general public licen[sc]e( gpl)?( version)? (3|v3)( 0)?", "gpl 3 0( only| or later)?"),
    ("gpl", "general public", "(gnu )?general public licen[sc]e", "gpl"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public licen[sc]e( version)? (2 1|v2 1)", "lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public licen[sc]e( version)? (3|v3)( 0)?", "lgpl 3 0( only| or later)?"),
    ("lgpl", "lesser", "(gnu )?lesser general public licen[sc]e", "lgpl"),
    ("lgpl-2.0", "library general", "(gnu )?library general public licen[sc]e( version 2)?", "lgpl 2 0( only| or later)?"),
    ("agpl-3.0", "affero", "(gnu )?affero general public licen[sc]e( version)?( 3| v3)?( 0)?", "agpl 3 0( only| or later)?"),
    ("gfdl", "documentation", "(gnu )?free documentation licen[sc]e( version 1 [123])?", "gfdl 1 [123]( only| or later)?"),
    ("bsd-2-clause", "bsd", "(simplified bsd|bsd 2 clause|2 clause bsd|freebsd) licen[sc]e", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) licen[sc]e", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(original bsd|bsd 4 clause|4 clause bsd) licen[sc]e", "bsd 4 clause"),
    ("0bsd", "bsd", "(zero clause bsd|bsd zero clause) licen[sc]e", "0bsd"),
    ("bsd", "bsd", "bsd( style)? licen[sc]e", "bsd"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e( version)? (1 1|v1 1)", "mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[sc]e( version)? (2|v2)( 0)?", "mpl 2 0"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "mpl"),
    ("epl-1.0", "eclipse", "eclipse public licen[sc]e( version)? (1|v1)( 0)?", "epl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public licen[sc]e( version)? (2|v2)( 0)?", "epl 2 0"),
    ("epl", "eclipse", "eclipse public licen[sc]e", "epl"),
    ("cddl-1.0", "common development", "common development and distribution licen[sc]e", "cddl 1 [01]"),
    ("cpl-1.0", "common public", "common public licen[sc]e( version 1 0)?", "cpl 1 0"),
    ("eupl-1.2", "european union", "european union public licen[sc]e( version)?( v)?( 1 [12])?", "eupl 1 2"),
    ("isc", "isc", "isc licen[sc]e", "isc"),
    ("zlib", "zlib", "zlib( libpng)? licen[sc]e", "zlib"),
    ("bsl-1.0", "boost", "boost software licen[sc]e( version 1 0)?", "bsl 1 0"),
    ("artistic-2.0", "artistic", "artistic licen[sc]e( version)? 2( 0)?", "artistic 2 0"),
    ("artistic-1.0", "artistic", "artistic licen[sc]e", "artistic 1 0"),
    ("python-2.0", "python", "python software foundation licen[sc]e( version 2)?", "python 2 0"),
    ("python-2.0", "psf", "psf licen[sc]e( version 2)?", "psf 2 0"),
    ("php-3.01", "php", "php licen[sc]e( version 3 0?1)?", "php 3 01"),
    ("postgresql", "postgresql", "postgresql licen[sc]e", "postgresql"),
    ("openssl", "openssl", "openssl licen[sc]e", "openssl"),
    ("ofl-1.1", "open font", "(sil )?open font licen[sc]e( version)?( 1 1)?", "ofl 1 1"),
    ("odbl-1.0", "database", "open (data commons open )?database licen[sc]e( v?1 0)?", "odbl 1 0"),
    ("wtfpl", "want to public", "do what the @ you want to public licen[sc]e", "wtfpl"),
    ("unlicense", "unlicense", "(the )?unlicense", "unlicense"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", "ms rl"),
    ("osl-3.0", "open software", "open software licen[sc]e( version)?( v)?( 3 0)?", "osl 3 0"),
    ("afl-3.0", "academic", "academic free licen[sc]e( version)?( v)?( 3 0)?", "afl 3 0"),
    ("busl-1.1", "business source", "business source licen[sc]e( 1 1)?", "busl 1 1"),
    ("sspl-1.0", "server side", "server side public licen[sc]e( v?1)?", "sspl 1 0"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?", "cc0 1 0"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd( [1-4] [05])?", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa( [1-4] [05])?", "cc by nc sa [1-4] [05]"),
    ("cc-by-nc", "cc by", "cc by nc( [1-4] [05])?", "cc by nc [1-4] [05]"),
    ("cc-by-nd", "cc by", "cc by nd( [1-4] [05])?", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc by", "cc by sa( [1-4] [05])?", "cc by sa [1-4] [05]"),
    ("cc-by", "cc by", "cc by( [1-4] [05])?", "cc by [1-4] [05]"),
    ("cc-by-nc-nd", "noderivatives", "attribution noncommercial noderivatives( [1-4] [05])?", "cc by nc nd"),
    ("cc-by-nc-sa", "noncommercial", "attribution noncommercial sharealike( [1-4] [05])?", "cc by nc sa"),
    ("cc-by-nc", "noncommercial", "attribution noncommercial( [1-4] [05])?", "cc by nc"),
    ("cc-by-sa", "sharealike", "attribution sharealike( [1-4] [05])?", "cc by sa"),
    ("cc-by", "creative commons", "creative commons attribution( [1-4] [05])?", "cc by"),
]

#: (label, keyword, pattern) of sentences that only a license's own text has. Other licenses share
#: the sentence on compliance, so it counts only in texts that name Apache.
SENTENCES = [
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use", "permission to use copy modify and or distribute this software for any purpose"),
    ("apache-2.0", "apache", "you may not use this file except in compliance with the license"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", "redistribut@( @){1,150} endorse or promote products"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mpl-2.0", "mozilla", "subject to the terms of the mozilla public license v 2 0"),
    ("public-domain", "public domain", "(is|are|been)( hereby)? (in|released into|placed in|dedicated to) the public domain"),
    ("proprietary", "copyright", "copyright( @){1,12} all rights reserved"),
    ("copyleft", "copyleft", "copyleft( @)? (license|licence|all rights reversed)"),
    ("as-is", "provided as is", "provided as is without( any)? (express or implied )?warranty"),
]

GRANTED = ("(licensed|released|distributed|available|published|provided|offered|redistributed)"
           "( to you)?( only)? under")
GRANT = GRANTED + "( the)?( terms of)?( the| an| a)? "


def rules() -> list[tuple[int, float, str, str, str]]:
    """(priority, confidence, label, keyword, pattern), strongest first.

    Every license has a rule for its tag in a source file, for a grant by name, for a grant by
    identifier, for "the X license" by identifier and for its bare name.
    """
    out = []
    for label, keyword, name, short in NAMES:
        plain = re.match("[a-z0-9 ]+", short)[0].strip()
        out += [(1, 1.0, label, f"spdx license identifier {plain}", f"spdx license identifier {short}"),
                (2, 0.95, label, keyword, GRANT + name),
                (2, 0.9, label, plain, f"{GRANT}{short}( licen[sc]e)?"),
                (3, 0.7, label, keyword, name)]
        if keyword != "cc by":
            out.append((3, 0.6, label, f"license {plain}", f"license {short}"))
    out += [(2, 0.9, *sentence) for sentence in SENTENCES]
    return sorted(set(out))


def entry_phrases() -> list[str]:
    """Patterns of which every match of every rule, and every base phrase, holds one."""
    def always(pattern: str) -> str:
        """The pattern without its groups and free characters."""
        less = re.sub(r"\([^()]*\)(\?|\{[^}]*\})?|\[[^]]*\]|@", "|", pattern)
        return less if less == pattern else always(less)

    others = {keyword for *_, keyword, pattern in rules()
              if "licen" not in always(pattern) and not pattern.startswith(GRANTED)}
    return ["licen", GRANTED, *sorted(others)]


def _holds(lowered: Column, phrase: str) -> Column:
    """Whether a text has the phrase; a search for its last word comes first, as that is fast."""
    found = F.contains(lowered, F.lit(phrase.split(" ")[-1]))
    return found & lowered.rlike(phrase.replace(" ", BETWEEN_WORDS)) if " " in phrase else found


def _matches(tagged: Column, pattern: Column) -> Column:
    return F.regexp_extract_all(tagged, pattern, F.lit(0))


def _over_tags(pattern: str) -> str:
    """The pattern over words that each follow their number and a '#'; '@' is any end of a word."""
    return r"(?<= )\d+#(?:" + pattern.replace(" ", r" \d+#").replace("@", "[^ ]+") + ")(?= )"


def _first(match: Column) -> Column:
    return F.substring_index(match, "#", 1).cast("bigint")


def _detect(tagged: Column, plain: Column) -> Column:
    """The labels and highest confidence that are left after suppression, and all base places."""
    def places(phrase: str, label: str) -> Column:
        return F.transform(_matches(tagged, F.lit(_over_tags(phrase))),
                           lambda m: F.struct(_first(m).alias("first"), F.lit(label).alias("label")))

    base = F.concat(*(places(*phrase) for phrase in BASE_PHRASES.items()))
    table = F.array(*(F.struct(F.lit(p).alias("priority"), F.lit(c).alias("confidence"), F.lit(label).alias("label"),
                               F.lit(k).alias("keyword"), F.lit(_over_tags(x)).alias("pattern"))
                      for p, c, label, k, x in rules()))
    active = F.filter(table, lambda r: F.contains(plain, r["keyword"]))
    found = F.flatten(F.transform(active, lambda r: F.transform(_matches(tagged, r["pattern"]), lambda m: F.struct(
        _first(m).alias("first"),
        (-(_first(m) + F.length(m) - F.length(F.replace(m, F.lit(" "), F.lit(""))))).alias("minus_last"),
        r["priority"].alias("priority"), r["label"].alias("label"), r["confidence"].alias("confidence")))))
    # Going up by first word, and down by last, a match lies inside an earlier one if one ended as late.
    start = F.struct(F.array(*[F.lit(-1).cast("bigint")] * 3).alias("ends"), F.array().cast("array<string>").alias("labels"),
                     F.lit(0.0).alias("score"))

    def step(state: Column, m: Column) -> Column:
        last = -m["minus_last"]
        inside = F.array_max(F.slice(state["ends"], F.lit(1), m["priority"])) >= last
        ends = F.transform(state["ends"], lambda e, i: F.when(i == m["priority"] - 1, F.greatest(e, last)).otherwise(e))
        return F.struct(ends.alias("ends"),
                        F.when(inside, state["labels"]).otherwise(
                            F.array_union(state["labels"], F.array(m["label"]))).alias("labels"),
                        F.when(inside, state["score"]).otherwise(
                            F.greatest(state["score"], m["confidence"])).alias("score"))

    left = F.aggregate(F.array_sort(found), start, step)
    return F.struct(base.alias("base"), left.alias("left"))


def scan(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every row.

    n_base counts all places of the base phrases; first_word and last_word are the word numbers
    where the first and the last of them start, or null. Labels are sorted and joined by commas.
    score is the confidence of the surest detection, 0 without one. A null text counts as empty.
    Rows are scanned one by one, whole; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    lowered = F.lower(text)
    possible = reduce(Column.__or__, (_holds(lowered, phrase) for phrase in entry_phrases()))
    words = F.regexp_extract_all(F.translate(text, string.ascii_uppercase, string.ascii_lowercase), F.lit(WORD), F.lit(0))
    # A one-element array names a value, so that it is worked out once.
    tagged = F.transform(F.array(words), lambda w: F.struct(
        F.concat(F.lit(" "), F.array_join(F.transform(w, lambda x, i: F.concat(i.cast("string"), F.lit("#"), x)), " "),
                 F.lit(" ")).alias("tagged"),
        F.array_join(w, " ").alias("plain")))
    found = F.when(possible, F.transform(tagged, lambda t: _detect(t["tagged"], t["plain"]))[0])
    base, left = F.col("found.base"), F.col("found.left")
    own = F.coalesce(F.array_distinct(base["label"]), F.array().cast("array<string>"))
    every = F.array_union(own, F.coalesce(left["labels"], F.array().cast("array<string>")))
    return docs.select("doc_id", F.regexp_count("text", F.lit(WORD)).alias("n_words"), found.alias("found")).select(
        "doc_id", F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.when(F.col("found").isNull(), 0).otherwise(F.size(base)).cast("bigint").alias("n_base"),
        F.array_min(base["first"]).alias("first_word"), F.array_max(base["first"]).alias("last_word"),
        F.array_join(F.array_sort(own), ",").alias("base_labels"), F.array_join(F.array_sort(every), ",").alias("labels"),
        F.greatest(F.coalesce(left["score"], F.lit(0.0)), F.when(F.size(own) > 0, 0.7).otherwise(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document."""
    return scan(read_table(spark, data_dir, "documents"))
