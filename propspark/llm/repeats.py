"""Stretches of a text that repeat one run of words again and again, and texts without the repeats.

A run is a stretch of words with smallest period q (words q apart are the same) that has at least
`LEAST_TIMES` periods and `LEAST_WORDS` words and that no neighbouring word continues.  Runs of all
periods are found in time that grows with n log n:

1. At each of the block lengths 8, 16, 32, ... every run with a period below twice that length
   holds a whole aligned block that comes again one period later.  A block is looked for in the
   words behind it by convolution: the sum of squared differences between block and text, for all
   distances at once, by an integer number-theoretic transform.  A sum of 0 is an occurrence.  Blocks
   whose first eight words don't come again soon enough can't have one and are left out.
2. Each distance is a seed: how far the text agrees with itself at this distance, to the left
   and to the right, gives the whole stretch.  Names for all stretches of 1, 2, 4, ... words make
   that a binary search, so long runs cost no more than short ones.

Texts are taken together, with a word of its own between two of them, so short texts share a step.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm import batches
from propspark.session import ship_by_value

LEAST_WORDS = 24
LEAST_TIMES = 3
# The shortest block.  A run of LEAST_WORDS words holds one whatever its period.
BLOCK = 8
# Words transformed at once; bounds a task's memory.
AT_ONCE = 1 << 19

# A prime with roots of unity of order 2^23, and a generator of its units.
PRIME = np.uint64(998_244_353)
GENERATOR = 3


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // PRIME * PRIME


def _roots(size: int, inverse: bool) -> np.ndarray:
    """The powers 0 .. size/2 - 1 of a root of unity of order ``size``."""
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    root = pow(root, -1, int(PRIME)) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.r_[powers, _mod(powers * np.uint64(pow(root, len(powers), int(PRIME))))]
    return powers


def transform(columns: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of every column; their length is a power of two.

    The inverse is not divided by the length.
    """
    size, count = columns.shape
    x = columns.reshape(size, 1, count)
    while len(x) > 1:  # x[j] is the transform of every len(x)-th value from the j-th on
        even, odd = np.split(x, 2)
        odd = _mod(odd * _roots(2 * x.shape[1], inverse)[:, None])
        x = np.concatenate([_mod(even + odd), _mod(even + PRIME - odd)], axis=1)
    return x.reshape(size, count)


def occurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of every place where the ``block`` words at one of ``starts`` come again less than 2 * ``block`` words later.

    ``words`` are below `PRIME`, and at least 3 * ``block`` of them follow each start.  Sums are taken modulo `PRIME`, so
    one in a billion places may be no occurrence.
    """
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    squares = np.r_[np.uint64(0), np.cumsum(_mod(words * words))]
    size = 4 * block
    for at in range(0, len(starts), max(1, AT_ONCE // size)):
        first = starts[at : at + max(1, AT_ONCE // size)]
        text, pattern = np.zeros((2, size, len(first)), np.uint64)
        text[: 3 * block] = words[first + np.arange(3 * block)[:, None]]
        pattern[-np.arange(block)] = text[:block]
        products = transform(_mod(transform(text) * transform(pattern)), inverse=True)[1 : 2 * block]
        products = _mod(products * np.uint64(pow(size, -1, int(PRIME)) * 2 % int(PRIME)))
        places = first + np.arange(1, 2 * block)[:, None]
        own = squares[first + block] - squares[first]
        distance, row = np.nonzero(_mod(squares[places + block] - squares[places] + own + PRIME - products) == 0)
        found.append((first[row], distance + 1))
    return tuple(map(np.concatenate, zip(*found)))


def _names(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: a number for the 2^k words at each place, the same for the same words."""
    names = [np.unique(words, return_inverse=True)[1]]
    while (step := 1 << len(names) - 1) * 2 <= len(words):
        last = names[-1]
        names.append(np.unique(last[:-step] * (int(last.max()) + 1) + last[step:], return_inverse=True)[1])
    return names


def _agreement(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from (or, going back, before) places ``a`` and ``b`` on are the same; a < b."""
    length = np.zeros_like(a)
    for k in reversed(range(len(names))):
        step, name = 1 << k, names[k]
        x, y = (a - length - step, b - length - step) if back else (a + length, b + length)
        inside = (x >= 0) & (y < len(name))
        same = np.zeros(len(a), bool)
        same[inside] = name[x[inside]] == name[y[inside]]
        length += same * step
    return length


def _again_soon(words: np.ndarray) -> np.ndarray:
    """For each place, how far on the same `BLOCK` words come again; a large number if they don't."""
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    for step in (1, 2, 4):
        mixed = (mixed[:-step] ^ (mixed[:-step] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + mixed[step:]
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    ahead = np.full(len(words), 1 << 60)
    ahead[order[same]] = order[same + 1] - order[same]
    return ahead


def find_runs(words: np.ndarray) -> np.ndarray:
    """(start, length, period) of every run of ``words`` (numbers far below `PRIME`), by start, then period."""
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= LEAST_WORDS:
        ahead, names, block = _again_soon(words), _names(words), BLOCK
        while block == BLOCK or LEAST_TIMES * block <= len(words):
            starts = np.arange(0, len(words), block)
            starts = starts[ahead[starts] < 2 * block]
            behind = int(words.max()) + 1 + np.arange(3 * block, dtype=np.uint64)  # words that occur nowhere else
            at, period = occurrences(np.r_[words, behind], starts, block)
            key = at * 2 * block + period  # the block before with the same distance lies in the same stretch
            first = ~np.isin(key - 2 * block * block, key)
            at, period = at[first], period[first]
            left = _agreement(names, at, at + period, back=True)
            length = left + _agreement(names, at, at + period, back=False) + period
            enough = length >= np.maximum(LEAST_WORDS, LEAST_TIMES * period)
            found.append(np.unique(np.column_stack([at - left, length, period])[enough], axis=0))
            block *= 2
    runs = np.unique(np.concatenate(found), axis=0)
    # The same stretch with a larger period is a multiple of the smallest one.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.slices(source, "text"):
        texts = [(t or "").encode().split() for t in batch["text"].to_pylist()]
        known = defaultdict()
        known.default_factory = known.__len__
        words = np.fromiter((known[w] for k, text in enumerate(texts) for w in (*text, k)), np.uint64)  # k stands behind text k alone
        ends = np.cumsum([len(text) + 1 for text in texts])
        of = np.repeat(np.arange(len(texts)), np.diff(ends, prepend=0))

        # Only texts in which some words come again can have runs.
        again = np.unique(of[np.arange(len(words)) + _again_soon(words) < ends[of]])
        places = np.flatnonzero(np.isin(of, again))
        runs = find_runs(words[places])
        runs[:, 0] = places[runs[:, 0]]

        start, length, period = runs.T
        dropped = np.cumsum(np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + length, minlength=len(words) + 1)) > 0
        for k in np.unique(of[start]).tolist():
            texts[k] = itertools.compress(texts[k], ~dropped[ends[k - 1] if k else 0 : ends[k]])
        offsets = np.searchsorted(of[start], np.arange(len(texts) + 1))
        start = start - np.r_[0, ends][of[start]]
        columns = {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(ends, prepend=0) - 1,
            "runs": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(list(map(pa.array, (start, length, period))), ["start", "length", "period"])),
            "collapsed": pa.array([b" ".join(text).decode() for text in texts], pa.string()),
        }
        yield pa.RecordBatch.from_pydict(columns)


def collapse(docs: DataFrame) -> DataFrame:
    """The runs of every row of ``docs`` (doc_id, text), and its text with only the first period of each.

    Words are separated by ASCII white space and compared as they are.  Each run has its first word,
    counted from 0, its length in words and its period; runs are ordered by start, then period.  A
    word is left out of ``collapsed`` when any run holds it behind that run's first period; the
    other words are joined by one space.  Null and empty texts have no words and no runs.  Every row
    is a text of its own.
    """
    for module in (__name__, batches.__name__):
        ship_by_value(module)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    run = "array<struct<start: bigint, length: bigint, period: bigint>>"
    return texts.mapInArrow(_collapse, f"doc_id bigint, n_words bigint, runs {run}, collapsed string")
