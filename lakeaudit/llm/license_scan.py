"""Finding licence notices in texts by ordered signature rules."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeaudit.llm.tables import sums_before

# What separates words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# label | SPDX identifier | words of which every form of the name has one | full name, as a pattern | version, if it has several
# A name comes before those that it begins with.
LICENSES = r"""
apache | Apache-1\.0 | apache | apache (software )?license | 1\.0
apache | Apache-1\.1 | apache | apache (software )?license | 1\.1
apache | Apache-2\.0 | apache | apache (software )?license | 2(\.0)?
mit | MIT | mit expat | (expat|mit)(/x11)? licen[sc]e
mit | MIT-0 | mit | mit no attribution
bsd-2-clause | BSD-2-Clause | bsd | (simplified|freebsd|2-clause) bsd licen[sc]e
bsd-3-clause | BSD-3-Clause | bsd | (modified|revised|new|3-clause) bsd licen[sc]e
bsd-4-clause | BSD-4-Clause | bsd | (original|old|4-clause) bsd licen[sc]e
0bsd | 0BSD | bsd | zero-clause bsd
isc | ISC | isc | isc licen[sc]e
gpl | GPL-1\.0(-only|-or-later|\+)? | gnu | gnu general public licen[sc]e | 1(\.0)?
gpl | GPL-2\.0(-only|-or-later|\+)? | gnu | gnu general public licen[sc]e | 2(\.0)?
gpl | GPL-3\.0(-only|-or-later|\+)? | gnu | gnu general public licen[sc]e | 3(\.0)?
lgpl | LGPL-2\.0(-only|-or-later|\+)? | gnu | gnu library general public licen[sc]e
lgpl | LGPL-2\.1(-only|-or-later|\+)? | gnu | gnu lesser general public licen[sc]e | 2\.1
lgpl | LGPL-3\.0(-only|-or-later|\+)? | gnu | gnu lesser general public licen[sc]e | 3(\.0)?
agpl | AGPL-3\.0(-only|-or-later|\+)? | gnu | gnu affero general public licen[sc]e
gfdl | GFDL-1\.[123](-only|-or-later)? | gnu | gnu free documentation licen[sc]e
mpl | MPL-1\.1 | mozilla | mozilla public licen[sc]e | 1\.1
mpl | MPL-2\.0 | mozilla | mozilla public licen[sc]e | 2\.0
epl | EPL-1\.0 | eclipse | eclipse public licen[sc]e | 1\.0
epl | EPL-2\.0 | eclipse | eclipse public licen[sc]e | 2\.0
cddl | CDDL-1\.[01] | distribution | common development and distribution licen[sc]e
cpl | CPL-1\.0 | common | common public licen[sc]e
eupl | EUPL-1\.[12] | european | european union public licen[sc]e
artistic | Artistic-[12]\.0 | artistic | (the )?artistic licen[sc]e
boost | BSL-1\.0 | boost | boost software licen[sc]e
zlib | Zlib | zlib | zlib(/libpng)? licen[sc]e
unlicense | Unlicense | unlicense | (the )?unlicense
wtfpl | WTFPL | fuck | do what the fuck you want to public licen[sc]e
python | PSF-2\.0 | python | python software foundation licen[sc]e
php | PHP-3\.01? | php | (the )?php licen[sc]e
postgresql | PostgreSQL | postgresql | (the )?postgresql licen[sc]e
openssl | OpenSSL | openssl | openssl licen[sc]e
ofl | OFL-1\.[01] | sil | sil open font licen[sc]e
odbl | ODbL-1\.0 | database | open data(base| commons open database) licen[sc]e
upl | UPL-1\.0 | universal | universal permissive licen[sc]e
ms-pl | MS-PL | microsoft | microsoft public licen[sc]e
ms-rl | MS-RL | microsoft | microsoft reciprocal licen[sc]e
ncsa | NCSA | ncsa | (university of illinois/)?ncsa open source licen[sc]e
cc0 | CC0-1\.0 | cc0 | cc0( 1\.0)?( universal)?
cc-by-nc-nd | CC-BY-NC-ND-[1-4]\.[05] | cc creative | (cc[\s-]by-nc-nd|creative commons attribution-noncommercial-noderivs)( [1-4]\.[05])?
cc-by-nc-sa | CC-BY-NC-SA-[1-4]\.[05] | cc creative | (cc[\s-]by-nc-sa|creative commons attribution-noncommercial-sharealike)( [1-4]\.[05])?
cc-by-nc | CC-BY-NC-[1-4]\.[05] | cc creative | (cc[\s-]by-nc|creative commons attribution-noncommercial)( [1-4]\.[05])?
cc-by-nd | CC-BY-ND-[1-4]\.[05] | cc creative | (cc[\s-]by-nd|creative commons attribution-noderivs)( [1-4]\.[05])?
cc-by-sa | CC-BY-SA-[1-4]\.[05] | cc creative | (cc[\s-]by-sa|creative commons attribution-sharealike)( [1-4]\.[05])?
cc-by | CC-BY-[1-4]\.[05] | cc creative | (cc[\s-]by|creative commons attribution)( [1-4]\.[05])?
"""

# What stands between a name and its version, as in "License, v. 2.0" or in the GNU file headers.
BEFORE_VERSION = (r"([\s,;:(*#/-]*+as published by the free software foundation[\s,;:*#/-]*+(either)?)?"
                  r"[\s,;:(*#/-]*+(version|ver\.?|v\.?)?[\s*#/]*+")

# Space between words, or a line break within a comment.
SPACE = r"\s[\s*#/;%-]*+"

# Ways to state a licence, the surest first: pattern around {id} or {name}, and how sure it is.
NOTICES = [
    (r"spdx-license-identifier:[ \t]*{id}(?![\w.-])", 1.0),
    (r"(licensed|released|distributed|available|published|redistribute\b.{{0,40}}) (under|by)( the)?( terms of)?( the)? {name}", 0.95),
    (r"(under|see|of) (the )?(terms of )?(the )?{name}", 0.9),
    (r"licen[sc]e(d)?[ \t]*[:=][ \t]*[\"']?({id}|{name})(?![\w.-])", 0.85),
    (r"(?<![\w-]){name}(?![\w-])", 0.7),
]

# Short names: label | words of which every form has one | name | version, if it has any
SHORT_NAMES = r"""
agpl | agpl agplv3 | agpl | [ -]?v?3(\.0)?
lgpl | lgpl lgplv2 lgplv3 | lgpl | [ -]?v?(2(\.[01])?|3(\.0)?)
gpl | gpl gplv1 gplv2 gplv3 | gpl | [ -]?v?[123](\.0)?
apache | apache | apache | [ -](v|version )?(1\.[01]|2(\.0)?)
bsd-2-clause | bsd | bsd[ -]2 | [ -]clause
bsd-3-clause | bsd | bsd[ -]3 | [ -]clause
bsd-4-clause | bsd | bsd[ -]4 | [ -]clause
bsd | bsd | bsd
mpl | mpl mplv1 mplv2 | mpl | [ -]?v?(1\.1|2(\.0)?)
epl | epl eplv1 eplv2 | epl | [ -]?v?[12](\.0)?
mit | mit | mit
"""

# Ways to state a licence by its short name, the version being optional.
SHORT_NOTICES = [
    (r"((licensed|released|distributed|available|published) under( the)?( terms of)?( the)?|licen[sc]e(d)?[ \t]*[:=]) "
     r"[\"'(]?{name}\+?(?![\w-]|\.\d)([ -]licen[sc]e)?", 0.85),
    (r"(?<![\w-]){name}\+?[ -](style )?licen[sc]ed?(?!\w)", 0.7),
    (r"(?<![\w/-]){name}\+?([ \t]?/[ \t]?| (or|and) )(mit|bsd|apache|[al]?gpl|mpl|epl)[ -]?v?[0-9]", 0.6),
]
# A short name that has a version needs no more words.
VERSIONED = (r"(?<![\w-]){name}\+?(?![\w-]|\.\d)", 0.6)

# Sentences of licence texts, the most particular first: label | a word that each form has | pattern | how sure it is.
# A licence that adds conditions to another one's text comes before it and spans both.
WORDINGS = r"""
bsd-4-clause | redistribution | redistribution and use in source and binary forms.{20,1500}?all advertising materials mentioning(.{1,900}?neither the name)? | 0.95
bsd-3-clause | redistribution | redistribution and use in source and binary forms.{20,1500}?(neither the name|may not be used to endorse) | 0.95
bsd-2-clause | redistribution | redistribution and use in source and binary forms, with or without modification | 0.85
ncsa | permission | permission is hereby granted, free of charge, to any person obtaining a copy.{20,900}?redistributions of source code must retain | 0.95
ofl | permission | permission is hereby granted, free of charge, to any person obtaining a copy of the font software | 0.95
json | permission | permission is hereby granted, free of charge, to any person obtaining a copy.{20,1200}?shall be used for good, not evil | 0.95
boost | permission | permission is hereby granted, free of charge, to any person or organi[sz]ation obtaining a copy | 0.95
mit | permission | permission is hereby granted, free of charge, to any person obtaining a copy | 0.95
isc | permission | permission to use, copy, modify,? and(/or)? distribute this software for any purpose with or without fee is hereby granted, provided that | 0.95
0bsd | permission | permission to use, copy, modify,? and(/or)? distribute this software for any purpose with or without fee is hereby granted(?!,) | 0.95
postgresql | permission | permission to use, copy, modify,? and distribute this software and its documentation for any purpose, without fee, and without a written agreement | 0.95
hpnd | permission | permission to use, copy, modify,?( and)? distribute(, and sell)? this software and its documentation for any purpose | 0.9
zlib | provided | this software is provided ['"]?as-is['"]?, without any express or implied warranty\. in no event will the authors? be held liable | 0.9
apache | perpetual | grants to you a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable | 0.85
mpl | covered | covered software is provided under this license on an ["']?as is["']? basis | 0.9
gpl | freedom | licenses for most software are designed to take away your freedom | 0.85
artistic | package | the intent of this document is to state the conditions under which a package may be copied | 0.9
openssl | openssl | this product includes software developed by the openssl project | 0.85
wtfpl | verbatim | copy and distribute verbatim or modified copies of this license document, and changing it is allowed | 0.95
beerware | retain | as long as you retain this notice you can do whatever you want with this stuff | 0.95
unlicense | unencumbered | this is free and unencumbered software released into the public domain | 0.95
cc0 | domain | has dedicated the work to the public domain | 0.9
public-domain | domain | (released|dedicated|placed) (in|to|into) the public domain | 0.9
proprietary | confidential | (proprietary and confidential|confidential and proprietary) | 0.8
proprietary | unauthorized | unauthorized (copying|use|reproduction|distribution) of this (file|software|program|code)\b.{0,60}? is (strictly )?prohibited | 0.85
"""


def _rows(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split(" | ")] for line in table.strip().splitlines()]


def signature_rules() -> list[tuple[int, str, str, str, float]]:
    """The rules in order of priority: ``(priority, keyword, label, pattern, certainty)``.

    Every licence is combined with every way to state it. Names without their
    version follow, then sentences of licence texts and short names. A rule has
    one row for each keyword, and whatever it matches has one of them.
    """
    rules = []
    for notice, sure in NOTICES:
        for label, spdx, words, name, *version in _rows(LICENSES):
            keys = set(words.split()) if "{name}" in notice else set()
            if "{id}" in notice:
                keys.add(re.match(r"\w+", spdx)[0].lower())
            rules.append((sorted(keys), label, notice.format(id=spdx, name=f"({name}{''.join(BEFORE_VERSION + v for v in version)})"), sure))
    unversioned = {(label, words, name): None for label, _, words, name, *version in _rows(LICENSES) if version}
    rules += [(words.split(), label, notice.replace("{id}|", "").format(name=f"({name})"), sure)
              for notice, sure in NOTICES for label, words, name in unversioned if "{name}" in notice]
    rules += [([key], label, pattern, float(sure)) for label, key, pattern, sure in _rows(WORDINGS)]
    short = [(label, words.split(), name, "".join(version)) for label, words, name, *version in _rows(SHORT_NAMES)]
    rules += [(keys, label, notice.replace("{name}", f"{name}({version})?" if version else name), sure)
              for notice, sure in SHORT_NOTICES for label, keys, name, version in short]
    rules += [(keys, label, VERSIONED[0].replace("{name}", name + version), VERSIONED[1]) for label, keys, name, version in short if version]
    return [(i, key, label, "(?is)" + re.sub(r"(?<!\[) ", lambda _: SPACE, pattern), sure)
            for i, (keys, label, pattern, sure) in enumerate(rules) for key in keys]


def _any_word(words: set[str]) -> str:
    # Words with the same first letter share a branch, so that most places are tried against few.
    rests = [(c, sorted((w[1:] for w in words if w[0] == c), key=lambda w: (-len(w), w))) for c in sorted({w[0] for w in words})]
    return r"(?<!\w)(" + "|".join(f"{c}(?:{'|'.join(rest)})" for c, rest in rests) + ")(?![a-z])"


def hints() -> str:
    """A pattern that every text with a notice matches: the word licence, or a keyword of what is named without it."""
    keys = {key for _, _, words, name, *_ in _rows(LICENSES) if "licen" not in name for key in words.split()}
    keys |= {key for _, words, *_ in _rows(WORDINGS) + _rows(SHORT_NAMES) for key in words.split()}
    return "(?i)licen[sc]e|" + _any_word(keys)


def phrase_places(text: str, phrases: list[str]) -> Column:
    """Where the words of a phrase stand consecutively: an array of (word, phrase), words from 0."""
    def places(phrase: str) -> Column:
        words = phrase.split(" ")
        pattern = (rf"(?i)(?<![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])" + f"{GAP}+".join(map(re.escape, words))
                   + r"(?![^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])")
        before = F.transform(F.split(text, pattern, -1), lambda gap: F.regexp_count(gap, F.lit(WORD)))
        # The words before a match: those of all gaps up to it, and the earlier matches.
        found = F.transform(F.slice(sums_before(before), 2, F.size(before)), lambda n, i: n + i * len(words))
        # Plain search for the words spares most texts the pattern.
        likely = reduce(Column.__and__, [F.lower(text).contains(word) for word in sorted(words, key=len, reverse=True)])
        return F.when(likely & F.col(text).rlike(pattern), F.transform(found, lambda at: F.struct(
            at.alias("word"), F.lit(phrase).alias("phrase")))).otherwise(F.array().cast("array<struct<word:int,phrase:string>>"))

    return F.concat(*map(places, phrases))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, licenses)`` for the documents with a licence notice.

    ``licenses`` is an array of (start, end, label, certainty, text), one for
    each notice. A document is tried only against the rules whose keyword is
    one of its words, an equi-join with the short table of rules.
    Of notices within one another, only the one whose rule comes first stays,
    or the longer one of the same rule's.

    Null and empty texts have no notices. Rows with the same doc_id and text
    count once.
    """
    spark: SparkSession = docs.sparkSession
    rules = signature_rules()
    by_key = {key: [r[0] for r in rules if r[1] == key] for key in sorted({r[1] for r in rules})}
    numbers = F.create_map(*[F.lit(x) for pair in by_key.items() for x in pair])
    table = spark.createDataFrame(sorted({(n, *rest) for n, _, *rest in rules}),
                                  "priority int, label string, pattern string, certainty double")
    hinted = docs.select("doc_id", "text").where(F.col("text").rlike(hints()))
    words = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit("(?i)" + _any_word(set(by_key))), F.lit(1)), F.lower))
    called = F.array_distinct(F.flatten(F.transform(words, lambda w: numbers[w])))
    tried = hinted.withColumn("priority", F.explode(called)).join(F.broadcast(table), "priority").where("text RLIKE pattern")

    gaps = F.transform(F.expr("split(text, pattern, -1)"), F.char_length)
    tried = tried.select("doc_id", "priority", "label", "certainty", gaps.alias("gaps"),
                         F.expr("regexp_extract_all(text, pattern, 0)").alias("found"))
    before = sums_before(F.zip_with("gaps", "found", lambda gap, hit: gap + F.coalesce(F.char_length(hit), F.lit(0))))
    places = F.arrays_zip(F.zip_with(before, "gaps", lambda n, gap: n + gap).alias("start"), F.col("found").alias("text"))
    hits = tried.select("doc_id", "priority", "label", "certainty", F.explode(places).alias("p")).where("p.text IS NOT NULL")
    hits = hits.select("doc_id", "p.start", (F.col("p.start") + F.char_length("p.text")).alias("end"),
                       "priority", "label", "certainty", "p.text").repartition("doc_id").distinct()

    # Notices that touch none of those before start a new group. Only notices of one group can hold one another.
    order = Window.partitionBy("doc_id").orderBy("start", F.desc("end"), "priority", "text")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    hits = hits.withColumn("first", (F.col("start") >= F.coalesce(reach, F.lit(0))).cast("int"))
    hits = hits.withColumn("part", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    hits = hits.groupBy("doc_id", "part").agg(F.collect_list(F.struct("start", "end", "priority", "label", "certainty", "text")).alias("all"))
    kept = F.filter("all", lambda x: ~F.exists("all", lambda y: (y["start"] <= x["start"]) & (y["end"] >= x["end"]) & (
        (y["priority"] < x["priority"]) | ((y["priority"] == x["priority"]) & (y["end"] - y["start"] > x["end"] - x["start"])))))
    kept = hits.select("doc_id", kept.alias("kept")).groupBy("doc_id").agg(F.array_sort(F.flatten(F.collect_list("kept"))).alias("kept"))
    return kept.select("doc_id", F.transform("kept", lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["label"].alias("label"),
        x["certainty"].alias("certainty"), x["text"].alias("text"))).alias("licenses"))
