"""Stupid-backoff scores of documents under a bigram model of all other documents.

The model is a table of how often each word and each pair of neighbouring words occurs.  Nothing is
left out of it, so it grows with the corpus; it is dealt by hash and never gathered in one place.

1. Texts are taken in blocks of about `BLOCK` words where they lie.  A block lists its distinct words
   and pairs once each, with their counts, cut into `PARTS` ranges of their hashes.
2. Each range adds up the counts of all blocks and answers every block in the order it asked.
3. Each block scores its texts.  What a text itself holds is subtracted first, since it would
   otherwise predict its own rare words perfectly:

    log S(w | v) = log count(v w) - log count(v)       if the pair occurs in another text,
                   log 0.4 + log count(w) - log total  otherwise.

A word that no other text holds counts as `UNSEEN` occurrences.  Words and pairs are known by
64-bit hashes; among a billion of them, two that share one are not to be expected.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.session import ship_by_value, stored

BACKOFF = 0.4
UNSEEN = 0.5
BLOCK = 2_000_000
PARTS = 1024

# The texts' words are numbers, which count through the hashes of the block's distinct words.
_BLOCKS = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("words", pa.binary()), ("hashes", pa.binary())])


def _pack(values: np.ndarray) -> bytes:
    """64-bit integers as compressed bytes, all first bytes before all second ones."""
    return zlib.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T).view(kind).ravel()


def _ngrams(words: np.ndarray, sizes: np.ndarray, hashes: np.ndarray):
    """Each word's text, where a word follows another of its text, the number of that pair, and all hashes and counts: words, then pairs."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    after = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    pairs, numbers, counts = np.unique(words[after - 1] * len(hashes) + words[after], return_inverse=True, return_counts=True)
    first, second = np.divmod(pairs, max(1, len(hashes)))
    keys = np.r_[hashes, hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[second]]
    return rows, after, numbers, keys, np.r_[np.bincount(words, minlength=len(hashes)), counts]


def _blocks(size: int):
    """Blocks of the texts of a partition (doc_id, text)."""

    def row(block: int, ids: list, sizes: list, words: list, known: dict) -> pa.RecordBatch:
        hashes = np.array([int.from_bytes(blake2b(w, digest_size=8).digest(), "little") for w in known], np.uint64)
        values = block, ids, sizes, _pack(np.concatenate(words)), _pack(hashes)
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _BLOCKS)], schema=_BLOCKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        ids, sizes, words, known, held = [], [], [], defaultdict(), 0
        known.default_factory = known.__len__
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [(t or "").lower().encode().split() for t in part.column(1).to_pylist()]
                ids += part.column(0).to_pylist()
                sizes += map(len, texts)
                words.append(np.fromiter((known[w] for text in texts for w in text), np.int64))
                held += len(words[-1])
                if held >= size:
                    yield row(block, ids, sizes, words, known)
                    block, ids, sizes, words, held = block + 1, [], [], [], 0
                    known.clear()
        if ids:
            yield row(block, ids, sizes, words, known)

    return run


def _ask(parts: int):
    """For each block and range of hashes: the sorted hashes of its words and pairs, and their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, sizes, words, hashes in zip(*batch.columns):
                *_, keys, counts = _ngrams(_unpack(words.as_py()), np.array(sizes.as_py(), np.int64), _unpack(hashes.as_py(), np.uint64))
                order = np.argsort(keys, kind="stable")
                keys, counts = keys[order], counts[order]
                part = (keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                ends = np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))
                held = np.flatnonzero(np.diff(ends))
                ranges = [slice(ends[k], ends[k + 1]) for k in held]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block.as_py()] * len(held), pa.int64()),
                        pa.array(held, pa.int32()),
                        pa.array([_pack(np.diff(keys[r], prepend=np.uint64(0))) for r in ranges], pa.binary()),
                        pa.array([_pack(counts[r]) for r in ranges], pa.binary()),
                    ],
                    ["block", "part", "keys", "counts"],
                )

    return run


def _add_up(asked: pa.Table) -> pa.Table:
    """For the rows of one range of hashes: the counts in all blocks, in each row's order."""
    keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in asked["keys"].to_pylist()]
    counts = np.concatenate([_unpack(v) for v in asked["counts"].to_pylist()])
    _, numbers = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(numbers, counts).astype(np.int64)[numbers]
    answers = np.split(totals, np.cumsum([len(k) for k in keys])[:-1])
    return pa.table({"block": asked["block"], "part": asked["part"], "totals": pa.array(map(_pack, answers), pa.binary())})


def _score(total: int):
    """(doc_id, n_words, log_score) for the texts of one block, from the block and its answers."""

    def left(groups: np.ndarray, numbers: np.ndarray, totals: np.ndarray) -> np.ndarray:
        """How often each n-gram occurs outside the text it stands in."""
        _, at, own = np.unique(groups * len(totals) + numbers, return_inverse=True, return_counts=True)
        return totals[numbers] - own[at]

    def run(block: pa.Table, answers: pa.Table) -> pa.Table:
        (text,) = block.to_pylist()
        sizes, hashes, words = np.array(text["sizes"], np.int64), _unpack(text["hashes"], np.uint64), _unpack(text["words"])
        rows, after, pairs, keys, _ = _ngrams(words, sizes, hashes)
        totals = np.zeros(len(keys), np.int64)
        if len(keys):
            totals[np.argsort(keys, kind="stable")] = np.concatenate([_unpack(t) for t in answers.sort_by("part")["totals"].to_pylist()])
        others = left(rows, words, totals[: len(hashes)])
        together = left(rows[after], pairs, totals[len(hashes) :])
        scores = np.log(BACKOFF) + np.log(np.maximum(others, UNSEEN)) - np.log(np.maximum(total - sizes, 1))[rows]
        met = together > 0
        scores[after[met]] = np.log(together[met]) - np.log(others[after[met] - 1])
        return pa.table({"doc_id": pa.array(text["doc_ids"], pa.int64()), "n_words": sizes, "log_score": np.bincount(rows, scores, len(sizes)).astype(float)})

    return run


def score(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, log_score, mean_log_score) for every doc_id of ``docs`` (doc_id, text).

    Words are separated by white space and compared in lower case.  ``log_score`` adds log S of
    every word; the first word of a text is backed off.  Texts without words score 0 with a null
    mean.  Every row is a text of its own; the scores of rows that share a doc_id, or have none,
    are added up.
    """
    ship_by_value(__name__)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    schema = "block bigint, doc_ids array<bigint>, sizes array<bigint>, words binary, hashes binary"
    blocks = stored(texts.mapInArrow(_blocks(BLOCK), schema), "language_model")
    total = blocks.select(F.sum(F.expr("aggregate(sizes, 0L, (a, b) -> a + b)"))).first()[0] or 0
    asked = blocks.select("block", "sizes", "words", "hashes").mapInArrow(_ask(PARTS), "block bigint, part int, keys binary, counts binary")
    answers = asked.groupBy("part").applyInArrow(_add_up, "block bigint, part int, totals binary")
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_score(total), "doc_id bigint, n_words bigint, log_score double")
    found = scored.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return found.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))
