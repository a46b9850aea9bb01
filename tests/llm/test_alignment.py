"""Aligned tokens against both libraries and a plain search for overlapping ranges."""

import hashlib
import os
import random
from bisect import bisect_left
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from propspark.llm import alignment, jobs

ODD = [None, "", " ", "a", "\n\n x\t\r\n", "ﬁ Ａ é 漢字 😀 ́", "▁ a mark", "<|endoftext|> <s> </s> <0x41>", "\x00\x1c \x1f\x85　", "a" * 3000, " " * 20_000 + "end", "x" + " \n" * 6000, "word " * 30_000]


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")


def ranges(lengths):
    ends = np.cumsum([*lengths]).tolist()
    return list(zip([0, *ends], ends))


def expected(texts, libraries):
    """A row for each text: counts, groups, and the strength of its links."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    first, second = libraries
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(k)) for k in a]
        b_bytes = [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode() for k in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == b" " + (text or "").encode():
            a = b = a_bytes = b_bytes = []
        a_ranges, b_ranges = ranges(map(len, a_bytes)) if a else [], ranges(map(len, b_bytes)) if b else []
        shared = sorted({e for _, e in a_ranges} & {e for _, e in b_ranges})
        inside = [([], []) for _ in shared]
        for side, ids, spans in ((0, a, a_ranges), (1, b, b_ranges)):
            for k, (_, end) in zip(ids, spans):
                inside[bisect_left(shared, end)][side].append(str(k))
        groups = [f"{','.join(x)}|{','.join(y)}" for x, y in inside]
        links, at = [], 0
        for x, (s, e) in zip(a, a_ranges):
            while at and b_ranges[at - 1][1] > s:
                at -= 1
            while at < len(b) and b_ranges[at][0] < e:
                if b_ranges[at][1] > s:
                    links.append((x, b[at]))
                at += 1
        found.append((len(a), len(b), groups, links))
    counts = Counter(link for *_, links in found for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    sha = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(n_a, n_b, len(g), len(ls), sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls), sha(g)) for n_a, n_b, g, ls in found]


def strengths(spark, texts, folder):
    spark.createDataFrame([(k // 2, t, "src", k) for k, t in enumerate(texts)], "doc_id long, text string, source string, pairs int").write.parquet(f"{folder}/documents.parquet")
    return sorted(tuple(r)[1:] for r in jobs.aligned_tokens(spark, str(folder)).collect())


def test_equals_a_plain_search(spark, tmp_path, libraries):
    r = random.Random(5)
    letters = "etaoin shrdlu.,\n  éß漢😀THE(){}_019'"
    texts = ODD + ["".join(r.choices(letters, k=r.randrange(200))) for _ in range(600)] + ["twice the same"] * 3
    texts += ["".join(chr(r.choice([r.randrange(1, 0xD800), r.randrange(32, 0x250)])) for _ in range(60)) for _ in range(200)]
    assert strengths(spark, texts, tmp_path) == sorted(expected(texts, libraries))


def test_empty_table(spark, tmp_path):
    assert strengths(spark, [], tmp_path) == []


def test_pairs_joined_without_broadcast(spark, tmp_path, monkeypatch, libraries):
    texts = ["some words here", "other words there"] * 5
    monkeypatch.setattr(alignment, "bounded_broadcast", lambda df: df)
    assert strengths(spark, texts, tmp_path) == sorted(expected(texts, libraries))


def test_long_chains_take_few_rounds():
    """Ranges of two bytes, shifted by one: a single group over all tokens."""
    ends = np.arange(2, 100_001, 2)
    shifted = np.r_[np.arange(1, 100_000, 2), 100_000]
    a_groups, b_groups, link_a, _ = alignment.jump(ends, shifted)
    assert not a_groups.any() and not b_groups.any()
    assert len(link_a) == 100_000
