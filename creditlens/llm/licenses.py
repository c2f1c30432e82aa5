"""License notices found by ordered rules, with Spark functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.sources.tables import load_table

# Words of a license notice: digits, letters and everything beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Phrases that are always reported, by the word they end in.
PHRASES = (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl"))
# Words that speak of licensing.
NOTICE_WORDS = ("license", "licence", "licensed", "licenses", "licensing", "copyright", "spdx", "warranty", "domain")
# Short names that also mean other things; they count only near one of `NOTICE_WORDS`.
AMBIGUOUS = ("bsd", "epl", "mpl")
# Whatever a rule finds has one of these words in it.
ANCHORS = (
    *NOTICE_WORDS,
    *AMBIGUOUS,
    *("agpl", "lgpl", "gpl", "gfdl", "cddl", "eupl", "cecill", "cc0", "unlicense", "unlicence"),
    *("attribution", "commons", "permission", "redistribution"),
)
# The longest find, a copyright line of one-letter words, has 34 words.
WORDS_AROUND = 34

# Label, keyword (a word that every such name has), name as a pattern over lower-case words, versions.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", ("1.0", "2.0", "3.0")),
    ("agpl", "agpl", r"agpl", ("1.0", "2.0", "3.0")),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e", ("2.0", "2.1", "3.0")),
    ("lgpl", "lgpl", r"lgpl", ("2.0", "2.1", "3.0")),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e", ("2.0", "2.1")),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e", ("1.1", "1.2", "1.3")),
    ("gfdl", "gfdl", r"gfdl", ("1.1", "1.2", "1.3")),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e", ("1.0", "2.0", "3.0")),
    ("gpl", "gpl", r"(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    ("apache", "apache", r"apache (?:software )?licen[sc]e", ("1.0", "1.1", "2.0")),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", ("1.0", "1.1", "2.0")),
    ("mpl", "mpl", r"mpl", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse", r"eclipse public licen[sc]e", ("1.0", "2.0")),
    ("epl", "epl", r"epl", ("1.0", "2.0")),
    ("edl", "eclipse", r"eclipse distribution licen[sc]e", ("1.0",)),
    ("cddl", "common", r"common development and distribution licen[sc]e", ("1.0", "1.1")),
    ("cddl", "cddl", r"cddl", ("1.0", "1.1")),
    ("cpl", "common", r"common public licen[sc]e", ("1.0",)),
    ("cpal", "common", r"common public attribution licen[sc]e", ("1.0",)),
    ("eupl", "european", r"european union public licen[sc]e", ("1.0", "1.1", "1.2")),
    ("eupl", "eupl", r"eupl", ("1.0", "1.1", "1.2")),
    ("osl", "open", r"open software licen[sc]e", ("1.0", "1.1", "2.0", "2.1", "3.0")),
    ("afl", "academic", r"academic free licen[sc]e", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", "artistic", r"artistic licen[sc]e", ("1.0", "2.0")),
    ("bsl", "boost", r"boost software licen[sc]e", ("1.0",)),
    ("busl", "business", r"business source licen[sc]e", ("1.1",)),
    ("sspl", "server", r"server side public licen[sc]e", ("1.0",)),
    ("ofl", "font", r"(?:sil )?open font licen[sc]e", ("1.0", "1.1")),
    ("odbl", "database", r"open (?:data commons open )?database licen[sc]e", ("1.0",)),
    ("lppl", "latex", r"latex project public licen[sc]e", ("1.0", "1.1", "1.2", "1.3")),
    ("apsl", "apple", r"apple public source licen[sc]e", ("1.0", "1.1", "1.2", "2.0")),
    ("php", "php", r"php licen[sc]e", ("3.0", "3.01")),
    ("python", "python", r"python (?:software foundation )?licen[sc]e", ("2.0",)),
    ("zpl", "zope", r"zope public licen[sc]e", ("1.1", "2.0", "2.1")),
    ("qpl", "q", r"q public licen[sc]e", ("1.0",)),
    ("ipl", "ibm", r"ibm public licen[sc]e", ("1.0",)),
    ("nposl", "profit", r"non profit open software licen[sc]e", ("3.0",)),
    ("rpl", "reciprocal", r"reciprocal public licen[sc]e", ("1.1", "1.5")),
    ("cecill", "cecill", r"cecill(?: free software)?(?: licen[sc]e)?", ("1.0", "1.1", "2.0", "2.1")),
    ("cc-by-nc-nd", "noderivatives", r"(?:creative commons )?attribution noncommercial noderivatives", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc-sa", "sharealike", r"(?:creative commons )?attribution noncommercial sharealike", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nc", "noncommercial", r"(?:creative commons )?attribution noncommercial", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-nd", "noderivatives", r"(?:creative commons )?attribution noderivatives", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by-sa", "sharealike", r"(?:creative commons )?attribution sharealike", ("2.0", "2.5", "3.0", "4.0")),
    ("cc-by", "commons", r"creative commons attribution", ("2.0", "2.5", "3.0", "4.0")),
    ("cc0", "commons", r"creative commons zero", ("1.0",)),
    ("cc0", "cc0", r"cc0", ("1.0",)),
    ("bsd", "bsd", r"(?:new |revised |simplified |modified )?bsd(?: [0234] clause)?(?: licen[sc]e)?", ("2 clause", "3 clause", "4 clause")),
    ("mit", "mit", r"mit licen[sc]e", ()),
    ("isc", "isc", r"isc licen[sc]e", ()),
    ("zlib", "zlib", r"zlib (?:libpng )?licen[sc]e", ()),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa (?:open source )?licen[sc]e", ()),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", ()),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", ()),
    ("openssl", "openssl", r"openssl licen[sc]e", ()),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", ()),
    ("vim", "vim", r"vim licen[sc]e", ()),
    ("ruby", "ruby", r"ruby licen[sc]e", ()),
    ("unlicense", "unlicense", r"unlicense", ()),
    ("unlicense", "unlicence", r"unlicence", ()),
    ("wtfpl", "want", r"do what the fuck you want to public licen[sc]e", ()),
)

# Sentences of license texts and notices that name no license.
SENTENCES = (
    ("mit", "granted", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "purpose", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("public-domain", "public", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("proprietary", "reserved", r"copyright .{0,60}all rights reserved"),
    ("no-warranty", "warranty", r"without warranty of any kind"),
    ("creative-commons", "commons", r"creative commons licen[sc]e"),
)


def rules() -> list[tuple[str, str, str, int]]:
    """The rules in order: label, keyword, pattern over words, priority.

    Every name gives a rule, and for each version one for `or later` and one for
    the version alone. Machine-readable tags have rules of their own.
    """
    made = []
    for label, keyword, name, versions in FAMILIES:
        for version in versions:
            number = version.replace(".", " ").removesuffix(" 0") + (r"(?: 0)?" if version.endswith(".0") else "")
            named = rf"(?:{name})(?: (?:version|v))? ?v?{number}"
            full = f"{label}-{version}".replace(" ", "-")
            tag = rf"spdx license identifier {label.replace('-', ' ')} {number}"
            made += [
                (full, "spdx", rf" {tag}(?: only)?(?= )", 95),
                (f"{full}-or-later", keyword, rf" {named}(?: of the licen[sc]e)? or (?:at your option )?(?:any )?later(?= )", 90),
                (full, keyword, rf" {named}(?= )", 80),
            ]
        made.append((label, keyword, rf" (?:{name})(?= )", 60))
        made.append((label, "spdx", rf" spdx license identifier {label.replace('-', ' ')}(?= )", 70))
    made += [(label, keyword, rf" {sentence}(?= )", 50) for label, keyword, sentence in SENTENCES]
    return list(dict.fromkeys(made))


def _rule_table() -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(label).alias("label"),
                F.lit(keyword).alias("keyword"),
                F.lit(pattern).alias("pattern"),
                F.lit(priority).alias("priority"),
            )
            for label, keyword, pattern, priority in rules()
        )
    )


def _matches(window: Column) -> Column:
    """What the rules find at the anchor of a window: label, priority, start and length.

    `window` has the words around an anchor as `text`, and `anchor`, the place of
    the space before it, from 1.
    """
    text = window["text"]
    near_notice = text.rlike(f" (?:{'|'.join(NOTICE_WORDS)}) ")
    tried = F.filter(
        _rule_table(),
        lambda rule: F.contains(text, F.concat(F.lit(" "), rule["keyword"], F.lit(" ")))
        & (~rule["keyword"].isin(*AMBIGUOUS) | near_notice)
        & F.regexp_like(text, rule["pattern"]),
    )

    def finds(rule: Column) -> Column:
        hits = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
        gaps = F.split(text, rule["pattern"], -1)

        def find(hit: Column, at: Column) -> Column:
            before = F.concat(F.slice(gaps, 1, at + 1), F.slice(hits, 1, at))
            return F.struct(
                rule["label"].alias("label"),
                rule["priority"].alias("priority"),
                (F.length(F.array_join(before, "")) + 1).alias("start"),
                F.length(hit).alias("length"),
            )

        return F.transform(hits, find)

    return F.filter(
        F.flatten(F.transform(tried, finds)),
        lambda find: (find["start"] <= window["anchor"]) & (find["start"] + find["length"] > window["anchor"]),
    )


def _unsuppressed(found: Column) -> Column:
    """The finds without those that another one contains.

    A find gives way to one that spans it and has a higher priority, or the same
    priority and more text.
    """

    def end(find: Column) -> Column:
        return find["start"] + find["length"]

    return F.filter(
        found,
        lambda find: ~F.exists(
            found,
            lambda other: (other["start"] <= find["start"])
            & (end(other) >= end(find))
            & (
                (other["priority"] > find["priority"])
                | ((other["priority"] == find["priority"]) & (other["length"] > find["length"]))
            ),
        ),
    )


def _phrase_places(words: Column, phrase: str, label: str) -> Column:
    """Numbers of the words at which a phrase starts, each with the label."""
    *before, last = phrase.split(" ")

    def start(word: Column, at: Column) -> Column:
        stands = (word == last) & (at >= len(before))
        for back, other in enumerate(reversed(before), 1):
            stands = stands & (F.get(words, at - back) == other)
        return F.when(stands, F.struct((at - len(before)).cast("long").alias("at"), F.lit(label).alias("label")))

    return F.filter(F.transform(words, start), lambda place: place.isNotNull())


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licenses that each text names or quotes.

    `documents` has doc_id and text. Upper-case A-Z count as lower case. Only
    texts with one of `ANCHORS` are looked at closely: for each such word the
    rules whose own keyword stands near it are tried on the words around it, and
    what they find there counts if the word is part of it.

    Returns doc_id, n_words, n_base (places of `PHRASES`), first_word and
    last_word (numbers, from 0, of the first and last of those places),
    base_labels, labels (those of the rules too) and score, the priority of the
    surest find over 100. Null and empty texts have no words and no labels.
    Repeated rows give repeated results, other columns are not read, and an
    empty table gives an empty result.
    """
    spaced = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(F.coalesce("text", F.lit(""))), F.lit(" ")), BETWEEN_WORDS, " "
    )
    relevant = F.col("spaced").rlike(f" (?:{'|'.join(ANCHORS)}) ")
    texts = documents.select("doc_id", spaced.alias("spaced")).select(
        "doc_id",
        (F.length("spaced") - F.length(F.replace("spaced", F.lit(" "))) - 1).cast("long").alias("n_words"),
        F.when(relevant, F.split(F.trim("spaced"), " ")).otherwise(F.array().cast("array<string>")).alias("words"),
    )

    words = F.col("words")
    places = [_phrase_places(words, phrase, label) for phrase, label in PHRASES]
    anchors = F.filter(
        F.transform(words, lambda word, at: F.when(word.isin(*ANCHORS), at)), lambda at: at.isNotNull()
    )

    def window(at: Column) -> Column:
        first = F.greatest(at - WORDS_AROUND, F.lit(0))
        before = F.array_join(F.slice(words, first + 1, at - first), " ")
        after = F.array_join(F.slice(words, at + 1, WORDS_AROUND + 1), " ")
        return F.struct(
            F.concat(F.lit(" "), F.when(at > first, F.concat(before, F.lit(" "))).otherwise(""), after, F.lit(" ")).alias("text"),
            F.when(at > first, F.length(before) + 2).otherwise(1).alias("anchor"),
        )

    found = texts.select(
        "doc_id",
        "n_words",
        F.concat(*places).alias("places"),
        F.transform(F.array_distinct(F.transform(anchors, window)), _matches).alias("found"),
    ).withColumn("finds", F.flatten(F.transform("found", _unsuppressed)))

    base = F.array_distinct(F.transform("places", lambda place: place["label"]))
    labels = F.array_union(base, F.transform("finds", lambda find: find["label"]))
    surest = F.array_max(F.transform("finds", lambda find: find["priority"]))
    at = F.transform("places", lambda place: place["at"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(at).alias("first_word"),
        F.array_max(at).alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(labels), ",").alias("labels"),
        F.greatest(
            F.coalesce(surest / 100, F.lit(0.0)), F.when(F.size("places") > 0, 0.6).otherwise(0.0)
        ).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))
