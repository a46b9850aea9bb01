"""Benchmark items inside training documents, found with a BM25 index and block-max WAND.

The test items are indexed: each word has a posting list of (item, score), cut into blocks that
know their highest score.  Scores are BM25 divided by the item's score for its own text, so that
one threshold holds for short and long items.  Every document is cut into overlapping passages
and every passage is a query:

1. Block bounds of all passages of a batch are summed at once.  A passage in which no block can
   reach the threshold is done; almost all are.
2. For the others, cursors move through the posting lists in item order, from one block that can
   reach the threshold to the next.  The pivot is the first item at which the lists' highest
   scores could reach the threshold; items before it are skipped and only pivots are scored.
3. An item above the threshold counts as leaked only if the document, around the passage, also
   repeats the word sequences of its question and of its answer.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.session import ship_by_value

K1, B = 1.2, 0.75
THRESHOLD = 0.6
OVERLAP = 0.6
PASSAGE = 128
# Items longer than half a passage are indexed in parts, so that some passage holds a part whole.
STRIDE = PASSAGE // 2
BLOCK = 4
# Items of fewer words stand in many texts by chance; `short_items` lists them.
SHORTEST = 5
# Parts of items in one index; a larger benchmark takes several passes over the documents.
INDEX_PARTS = 5000

_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def split_items(items: DataFrame) -> DataFrame:
    """(item_id, question, answer) from items (item_id, text) without a marked answer.

    The last quarter of the words, at least one, is taken for the answer.
    """
    words = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    cut = F.greatest(F.lit(0), F.size("w") - F.greatest(F.lit(1), F.floor(F.size("w") / 4))).cast("int")
    parts = items.select("item_id", words.alias("w")).withColumn("cut", cut)
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    return parts.select("item_id", part(F.lit(1), F.col("cut")).alias("question"), part(F.col("cut") + 1, F.size("w")).alias("answer"))


@dataclass
class Part:
    """The k-th part of an item, up to STRIDE words, and how many of them belong to the question.

    ``entry`` tells different items that share an id apart.
    """

    item_id: int
    entry: int
    k: int
    words: list[str]
    question: int


class Index:
    """Posting lists of item parts, ordered so that parts of similar length share blocks."""

    def __init__(self, parts: list[Part], found_in: dict[str, int], total: int, average: float):
        self.wanted: dict[int, tuple[list[str], list[str]]] = {}
        for part in sorted(parts, key=lambda p: (p.entry, p.k)):
            question, answer = self.wanted.setdefault(part.entry, ([], []))
            question += part.words[: part.question]
            answer += part.words[part.question :]
        self.parts = parts = sorted(parts, key=lambda p: (len(p.words), p.item_id, p.entry, p.k))
        self.terms: dict[str, int] = {}
        postings: list[list[tuple[int, float]]] = []
        for k, part in enumerate(parts):
            own = {}
            for w in part.words:
                own[w] = own.get(w, 0) + 1
            idf = {w: np.log(1 + (total - found_in[w] + 0.5) / (found_in[w] + 0.5)) for w in own}
            score = {w: idf[w] * n * (K1 + 1) / (n + K1 * (1 - B + B * len(part.words) / average)) for w, n in own.items()}
            for w, s in score.items():
                if w not in self.terms:
                    self.terms[w] = len(postings)
                    postings.append([])
                postings[self.terms[w]].append((k, s / sum(score.values())))
        self.items = [[k for k, _ in p] for p in postings]
        self.scores = [[float(s) for _, s in p] for p in postings]
        # Highest score of every word in every block of parts; the last row stands for other words.
        count = -(-len(parts) // BLOCK)
        self.blocks = np.zeros((len(postings) + 1, count), dtype=np.float32)
        self.ends = []
        for t, (at, scores) in enumerate(zip(self.items, self.scores)):
            np.maximum.at(self.blocks[t], np.array(at) // BLOCK, scores)
            self.ends.append(np.searchsorted(at, np.arange(count + 1) * BLOCK).tolist())

    def search(self, terms: np.ndarray, blocks: np.ndarray) -> list[tuple[int, float]]:
        """(part, score) of the parts in ``blocks`` that score at least THRESHOLD for distinct ``terms``."""
        found = []
        for block in blocks.tolist():
            # The stretch of each posting list that lies in this block, and its highest score there.
            lists = []
            for t, high in zip(terms.tolist(), self.blocks[terms, block].tolist()):
                if high:
                    a, b = self.ends[t][block], self.ends[t][block + 1]
                    lists.append([self.items[t][a:b], self.scores[t][a:b], high, 0])
            while True:
                lists = sorted((x for x in lists if x[3] < len(x[0])), key=lambda x: x[0][x[3]])
                bound, pivot = 0.0, None
                for items, _, high, at in lists:
                    bound += high
                    if bound >= THRESHOLD - 1e-5:
                        pivot = items[at]
                        break
                if pivot is None:
                    break
                score = 0.0
                for x in lists:
                    while x[3] < len(x[0]) and x[0][x[3]] < pivot:
                        x[3] += 1
                    if x[3] < len(x[0]) and x[0][x[3]] == pivot:
                        score += x[1][x[3]]
                        x[3] += 1
                if score >= THRESHOLD:
                    found.append((pivot, score))
        return found

    def candidates(self, terms: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(first word, distinct terms, blocks) of the passages in which blocks can reach the threshold.

        ``terms`` has the number of each word of a document, or -1 for words of no item.
        """
        starts = np.arange(0, max(1, len(terms) - STRIDE), STRIDE)
        lengths = np.minimum(PASSAGE, len(terms) - starts)
        at = np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
        passage, held = np.repeat(np.arange(len(starts)), lengths), terms[at]
        keys = np.unique((passage * len(self.blocks) + held)[held >= 0])
        if not len(keys):
            return []
        passage, held = np.divmod(keys, len(self.blocks))
        first = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
        able = np.add.reduceat(self.blocks[held], first) >= THRESHOLD - 1e-4
        ends = np.r_[first[1:], len(keys)]
        return [(int(starts[passage[first[k]]]), held[first[k] : ends[k]], np.flatnonzero(able[k])) for k in np.flatnonzero(able.any(axis=1))]

    def leaks(self, words: list[str]) -> list[tuple[int, float, float, float, int]]:
        """(item_id, score, question and answer overlap, first word of the passage), the best passage of each item."""
        terms = np.fromiter(map(self.terms.get, words, itertools.repeat(-1)), np.int64, len(words))
        best: dict[int, tuple[int, float, float, float, int]] = {}
        for start, held, blocks in self.candidates(terms):
            for k, score in self.search(held, blocks):
                item, wanted = self.parts[k].item_id, self.wanted[self.parts[k].entry]
                if score <= best.get(item, (0, 0.0))[1]:
                    continue
                reach = sum(map(len, wanted))
                around = words[max(0, start - reach) : start + PASSAGE + reach]
                shares = [overlap(side, around) for side in wanted]
                if min(shares) >= OVERLAP:
                    best[item] = (item, score, *shares, start)
        return [best[k] for k in sorted(best)]


def overlap(wanted: list[str], passage: list[str], n: int = 3) -> float:
    """Share of the ``n``-word sequences of ``wanted`` that ``passage`` repeats; 1 if nothing is wanted."""
    n = min(n, len(wanted))
    if not n:
        return 1.0
    grams = lambda words: [tuple(words[k : k + n]) for k in range(len(words) - n + 1)]
    there = set(grams(passage))
    own = grams(wanted)
    return sum(g in there for g in own) / len(own)


def _is_short() -> Column:
    return F.regexp_count(F.concat_ws(" ", "question", "answer"), F.lit(r"(?U)\w+")) < SHORTEST


def short_items(items: DataFrame) -> DataFrame:
    """The rows of ``items`` (item_id, question, answer) that are too short to be searched for."""
    return items.where(_is_short())


def indexes(items: DataFrame) -> Iterator[Index]:
    """Indexes of ``items`` (item_id, question, answer), each of at most INDEX_PARTS parts.

    Word statistics cover all items.  Items without an id or with fewer than
    SHORTEST words are left out; different items that share an id are all searched.
    """

    def cut(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in rows:
            out = []
            for item, entry, question, answer in zip(part["item_id"], part["entry"], part["question"], part["answer"]):
                first, second = words_of(question), words_of(answer)
                words = first + second
                pieces = -(-len(words) // STRIDE)
                for k in range(pieces):
                    a, b = k * len(words) // pieces, (k + 1) * len(words) // pieces
                    out.append((item, entry, k, words[a:b], min(max(0, len(first) - a), b - a)))
            yield pd.DataFrame(out, columns=["item_id", "entry", "k", "words", "question"])

    items = items.where(F.col("item_id").isNotNull() & ~_is_short()).select(F.col("item_id").cast("bigint").alias("item_id"), "question", "answer")
    items = items.distinct().withColumn("entry", F.xxhash64("item_id", F.struct("question", "answer")))
    parts = items.mapInPandas(cut, "item_id bigint, entry bigint, k int, words array<string>, question int")
    total, average = parts.agg(F.count("*"), F.avg(F.size("words"))).first()
    counts = parts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
    passes = -(-total // INDEX_PARTS)
    for k in range(passes):
        # Dealt by hash, a pass holds about INDEX_PARTS parts of at most STRIDE words.
        own = parts.where(F.expr(f"pmod(xxhash64(item_id), {passes}) = {k}"))
        words = own.select(F.explode("words").alias("word")).distinct()
        found_in = {r["word"]: r["count"] for r in counts.join(words, "word", "left_semi").toLocalIterator()}
        yield Index([Part(r["item_id"], r["entry"], r["k"], r["words"], r["question"]) for r in own.toLocalIterator()], found_in, total, average)


LEAKS = "array<struct<item_id: bigint, score: double, question_overlap: double, answer_overlap: double, first_word: int>>"


def _leaks_in(index: Index) -> Column:
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "question_overlap", "answer_overlap", "first_word")
        return texts.map(lambda t: [dict(zip(names, found)) for found in index.leaks(words_of(t))])

    return leaks("text")


def leaked_items(items: DataFrame) -> Column:
    """A column over ``text``: the items (item_id, question, answer) that the text holds.

    Null and empty texts hold none, and so does every text if there are no items.
    """
    ship_by_value(__name__)
    found = [_leaks_in(index) for index in indexes(items)]
    return F.concat(*found) if found else F.array().cast(LEAKS)


def matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row for every document and item that it holds: doc_id, item_id, score, overlaps, first_word.

    ``docs`` has doc_id and text.  Rows are judged one by one, so repeated or null ids are kept.
    """
    return docs.select("doc_id", F.explode(leaked_items(items)).alias("leak")).select("doc_id", "leak.*")
