"""Alignment of two tokenizers' tokens by the bytes that they cover.

A byte-level BPE vocabulary (A) and a SentencePiece model (B) cut the same bytes in different places.
Two tokens are linked when their byte ranges overlap, and tokens that are connected by links form a
group: the shortest stretch that both tokenizers cut out whole.

Groups are found by pointer jumping.  Every token points to the token that reaches farthest to the
right among those it overlaps, itself included; where an A and a B token end at the same byte, that is
the B token.  Following all pointers at once, twice as far in each round, brings every token to the
last token of its group, so the rounds grow with the logarithm of the longest group.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propspark.llm import batches
from propspark.session import bounded_broadcast, ship_by_value, stored

# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of this length or more is merged apart, as the splitting pattern can't take it.
_LONG_SPACE = re.compile(r"(?:(?![\x1c-\x1f])\s){5000,}")
MARK = "▁"

_ALIGNED = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs array<bigint>, times array<int>"


class ByteTokens:
    """A byte-level BPE vocabulary from the lines of a rank file."""

    def __init__(self, ranks: bytes):
        import tiktoken

        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes = [b""] * (max(known.values()) + 1)
        for token, rank in known.items():
            self.bytes[rank] = token
        self.coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=known, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """Token numbers of ``text``; special tokens' strings are plain text."""
        out, start = [], 0
        for space in _LONG_SPACE.finditer(text) if len(text) > 5000 else ():
            end = space.end() - (space.end() < len(text))  # the last one belongs to the word behind it
            out += self.coder.encode_ordinary(text[start : space.start()])
            out += self.coder._encode_single_piece(text[space.start() : end])
            start = end
        return out + self.coder.encode_ordinary(text[start:])


class PieceTokens:
    """A SentencePiece model with byte fallback, from the content of its file."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelled = lambda k: bytes([int(self.coder.id_to_piece(k)[3:5], 16)]) if self.coder.is_byte(k) else self.coder.id_to_piece(k).replace(MARK, " ").encode()
        self.bytes = [spelled(k) for k in range(self.coder.vocab_size())]

    def encode(self, text: str) -> list[int]:
        return self.coder.encode(text)


def jump(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and links of the tokens that end before the given bytes; both lists end at the same one.

    Returns the group of every A and every B token, counted from 0, and the A and the B token of
    every link.
    """
    size, n = int(a_ends[-1]) if len(a_ends) else 0, len(a_ends)
    cuts_a, cuts_b = np.zeros(size, np.int32), np.zeros(size, np.int32)
    cuts_a[a_ends - 1] = cuts_b[b_ends - 1] = 1
    a_at, b_at = np.cumsum(cuts_a, dtype=np.int32) - cuts_a, np.cumsum(cuts_b, dtype=np.int32) - cuts_b  # tokens that hold each byte
    over = a_at[b_ends - 1]
    farther = a_ends[over] > b_ends
    target = np.r_[n + b_at[a_ends - 1], np.where(farther, over, n + np.arange(len(b_ends)))]
    while True:
        further = target[target]
        if np.array_equal(further, target):
            break
        target = further
    last = np.cumsum(~farther) - 1  # the last token of a group is a B token that no A token outreaches
    groups = last[target - n]
    pieces = np.flatnonzero(cuts_a | cuts_b)
    return groups[:n], groups[n:], a_at[pieces], b_at[pieces]


def _written(tokens: np.ndarray, groups: np.ndarray, of_b: np.ndarray, names: list[bytes]) -> tuple[bytes, np.ndarray]:
    """All groups as text, `a1,a2|b1;a3|b2;`, and where each of them ends; ``names`` has every token with `,`, `|` and `;`."""
    key = groups * 2 + of_b
    order = np.argsort(key, kind="stable")
    tokens, key = tokens[order], key[order]
    last = np.r_[key[1:] != key[:-1], True][: len(key)]
    parts = [names[k] for k in (tokens + len(names) // 3 * last * (1 + key % 2)).tolist()]
    return b"".join(parts), np.cumsum(np.fromiter(map(len, parts), np.int64))[last & (key % 2 == 1)]


def _align(ranks: bytes, model: bytes):
    def run(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = ByteTokens(ranks), PieceTokens(model)
        n_a, n_b = (len(c.bytes) for c in coders)
        lengths = [np.fromiter(map(len, c.bytes), np.int64) for c in coders]
        names = [b"%d%c" % (k, sign) for sign in b",|;" for k in (*range(n_a), *range(n_b))]
        for batch in batches.slices(source, "text"):
            rows = []
            for text in batch["text"].to_pylist():
                spelled = b" " + (text or "").encode()
                both = (coders[0].encode(" " + text), coders[1].encode(text)) if text else ([], [])
                rows.append(both if all(b"".join(map(c.bytes.__getitem__, ids)) == spelled for c, ids in zip(coders, both)) else ([], []))
            n = len(rows)
            sizes = [np.fromiter((len(row[side]) for row in rows), np.int64, n) for side in (0, 1)]
            a, b = (np.fromiter((k for row in rows for k in row[side]), np.int64) for side in (0, 1))
            of_a, of_b = (np.repeat(np.arange(n), size) for size in sizes)
            a_groups, b_groups, link_a, link_b = jump(np.cumsum(lengths[0][a]), np.cumsum(lengths[1][b]))

            written, ends = _written(np.r_[a, b + n_a], np.r_[a_groups, b_groups], np.repeat([0, 1], [len(a), len(b)]), names)
            n_groups = np.bincount(of_b[np.flatnonzero(np.diff(b_groups, append=-1))], minlength=n)
            bounds = np.r_[0, ends][np.r_[0, np.cumsum(n_groups)]].tolist()

            links = np.sort((of_a[link_a] * n_a + a[link_a]) * n_b + b[link_b])
            starts = np.flatnonzero(np.diff(links, prepend=-1))
            row, pair = np.divmod(links[starts], n_a * n_b)
            offsets = pa.array(np.searchsorted(row, np.arange(n + 1)), pa.int32())
            columns = {
                "doc_id": batch["doc_id"],
                "n_a": sizes[0],
                "n_b": sizes[1],
                "n_groups": n_groups,
                "n_links": np.bincount(of_a[link_a], minlength=n),
                "groups": [written[start : max(start, end - 1)].decode() for start, end in zip(bounds, bounds[1:])],
                "pairs": pa.ListArray.from_arrays(offsets, pa.array((pair // n_b << 32) + pair % n_b)),
                "times": pa.ListArray.from_arrays(offsets, pa.array(np.diff(starts, append=len(links)), pa.int32())),
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def align(docs: DataFrame, ranks_path: str | None = None, model_path: str | None = None) -> DataFrame:
    """The tokens of every row of ``docs`` (doc_id, text) under both tokenizers, in groups.

    A encodes a space and the text; B the text, before which it puts a space itself.  ``groups`` is
    `a1,a2|b1;a3|b2,b3`: the numbers of A's and B's tokens, group by group.  ``pairs`` has the
    distinct linked pairs, A's number in the upper and B's in the lower 32 bits, and ``times`` how
    many links of the text hold each.  Texts that are null or empty, or that either tokenizer
    doesn't give back byte for byte, have no tokens.

    The paths default to byte_bpe_50k.tiktoken and piece_bpe_32k.model in the folder that
    TOKENIZER_DIR names; the files are read on the driver.
    """
    for module in (__name__, batches.__name__):
        ship_by_value(module)
    content = []
    for path, name in ((ranks_path, "byte_bpe_50k.tiktoken"), (model_path, "piece_bpe_32k.model")):
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            content.append(file.read())
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_align(*content), _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best) over all texts: how many links hold a pair, and whether its B token has none that more links hold."""
    links = aligned.select(F.inline(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    counts = links.groupBy("pair").agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.expr("pair & 4294967295")))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def link_strengths(aligned: DataFrame) -> DataFrame:
    """Every row of ``aligned``, with how usual its links are among all rows instead of the links.

    ``count_sum`` adds up over the row's links how many links of all rows hold the same pair of
    tokens; ``n_best`` counts the links to the A token that their B token is linked to most often,
    ties included.  Both are 0 without tokens.  Rows that share a doc_id, or have none, stay apart.

    ``aligned`` is read twice, so it should be a written table.  The table of pairs is sent to
    where the rows lie while it is small; a larger one is joined by pair.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]
    counts = bounded_broadcast(stored(pair_counts(aligned), "alignment"))
    links = aligned.withColumn("row", F.monotonically_increasing_id()).select("row", *kept, F.inline_outer(F.arrays_zip("pairs", "times")).alias("pair", "times"))
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("bigint")
    found = links.join(counts, "pair", "left").groupBy("row", *kept)
    return found.agg(total(F.when(F.col("best"), F.col("times"))).alias("n_best"), total(F.col("times") * F.col("count")).alias("count_sum")).drop("row")
