"""Licence texts in documents, by an index of their rarest words and the words' positions.

Every template is a phrase whose words stand at fixed distances.  The index lists each template
under its words of highest inverse frequency among all templates.  A document looks up only those
words; each hit proposes a start for the template, at which the other words are compared position
by position.  A template counts where enough of its words stand in place and its key phrase is
complete.  All steps are array functions on one row, so no row moves and the work is one scan.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Everything except digits, lower-case letters and characters beyond ASCII separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A phrase, the part of it that must be complete, and the share of its words that must match.

    Exact templates report their label as a statement of the licence; the others are longer
    passages of the licences, which are often quoted with small changes.
    """

    label: str
    words: str
    key: str = ""
    share: float = 1.0

    @property
    def exact(self) -> bool:
        return self.share == 1.0


STATEMENTS = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)
_CC_BY = "creative commons attribution"
# The longer names of the licences that add conditions to cc-by, in their usual spellings.
_CONDITIONS = {
    "cc-by-nc": [(nc,) for nc in ("noncommercial", "non commercial")],
    "cc-by-nd": [(nd,) for nd in ("noderivatives", "no derivatives", "noderivs", "no derivs")],
    "cc-by-sa": [(sa,) for sa in ("sharealike", "share alike")],
}
_CONDITIONS |= {f"cc-by-nc-{x}": [a + b for a in _CONDITIONS["cc-by-nc"] for b in _CONDITIONS[f"cc-by-{x}"]] for x in ("nd", "sa")}
PASSAGES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge", 0.8),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms", 0.8),
    Template("gpl", "under the terms of the gnu general public license", "gnu general public license", 0.8),
    Template("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license", 0.8),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license", 0.8),
    Template("cc-by", "licensed under a creative commons attribution", _CC_BY, 0.8),
    *(
        Template(label, f"licensed under a {_CC_BY} {' '.join(names)}", f"{_CC_BY} {' '.join(names)}", 0.8)
        for label, spellings in _CONDITIONS.items()
        for names in spellings
    ),
)


def rare_words(templates: tuple[Template, ...]) -> dict[str, list[tuple[int, int]]]:
    """For each indexed word its postings: template number and the word's place in it.

    An exact template is listed under its rarest word.  Any other is listed under as many of its
    rarest words as may be missing, and one more, so that a sufficient match holds one of them.
    """
    lists = [t.words.split() for t in templates]
    found_in = Counter(w for words in lists for w in set(words))
    index: dict[str, list[tuple[int, int]]] = {}
    for k, (template, words) in enumerate(zip(templates, lists)):
        missing = len(words) - math.ceil(template.share * len(words) - 1e-9)
        places = sorted(range(len(words)), key=lambda at: (found_in[words[at]], -len(words[at]), at))
        for at in places[: missing + 1]:
            index.setdefault(words[at], []).append((k, at))
    return index


def words_of(text: str) -> Column:
    """The words of a text column with A-Z in lower case; none for a null text."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, SEPARATORS), lambda w: w != "")


def _array(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def scan(docs: DataFrame, statements: tuple[Template, ...] = STATEMENTS, passages: tuple[Template, ...] = PASSAGES) -> DataFrame:
    """(doc_id, n_words, found) for every row of ``docs`` (doc_id, text).

    ``found`` lists, by start, each place where a template stands: its first and last word
    (counted from 0), label, whether it is an exact statement, and the share of words in place.
    Of passages that start at the same word only the longest counts, so that the name of a licence
    does not also report one whose name it begins with.
    Null and empty texts have no words and no places; rows are judged one by one.
    """
    templates = statements + passages
    index = rare_words(templates)
    postings = F.array(*[F.struct(F.lit(w).alias("word"), F.lit(k).alias("template"), F.lit(at).alias("at")) for w, hits in index.items() for k, at in hits])
    table = F.array(
        *[
            F.struct(
                F.lit(t.label).alias("label"),
                F.lit(t.exact).alias("exact"),
                F.lit(t.share).alias("share"),
                _array(t.words.split()).alias("words"),
                F.lit(len(t.words.split())).alias("n"),
                F.lit(t.words[: t.words.index(t.key)].count(" ")).alias("key_at"),
                _array(t.key.split()).cast("array<string>").alias("key"),
            )
            for t in templates
        ]
    )
    hit = lambda word, place: F.struct(word.alias("word"), place.alias("place"))
    hits = F.filter(F.transform("words", hit), lambda h: h["word"].isin(*index))
    start = lambda h: F.transform(
        F.filter(postings, lambda p: p["word"] == h["word"]), lambda p: F.struct((h["place"] - p["at"]).alias("start"), p["template"].alias("template"))
    )

    def measured(place: Column) -> Column:
        t = F.get(table, place["template"])
        same = lambda word, at: F.when(word == F.get(F.col("words"), place["start"] + at), 1).otherwise(0)
        in_place = F.aggregate(F.transform(t["words"], same), F.lit(0), lambda a, b: a + b)
        key = F.slice(F.col("words"), F.greatest(place["start"] + t["key_at"], F.lit(0)) + 1, F.size(t["key"])) == t["key"]
        return F.struct(
            place["start"].cast("bigint").alias("first_word"),
            (place["start"] + t["n"] - 1).cast("bigint").alias("last_word"),
            t["label"].alias("label"),
            t["exact"].alias("exact"),
            F.when(key & (in_place >= t["share"] * t["n"] - F.lit(1e-9)), in_place / t["n"]).otherwise(0.0).alias("share"),
        )

    out = docs.select("doc_id", words_of("text").alias("words")).withColumn("hits", hits)
    out = out.withColumn("starts", F.array_distinct(F.flatten(F.transform("hits", start))))
    found = F.array_sort(F.filter(F.transform("starts", measured), lambda m: m["share"] > 0))
    out = out.select("doc_id", F.size("words").cast("bigint").alias("n_words"), found.alias("places"))
    # Places are in order of their first and then their last word.
    longest = lambda m, k: m["exact"] | ~F.get("places", k + 1)["first_word"].eqNullSafe(m["first_word"])
    return out.select("doc_id", "n_words", F.filter("places", longest).alias("found"))
