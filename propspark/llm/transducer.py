"""SentencePiece encoding and decoding by shortest paths through a weighted transducer.

Three machines are compiled from a model file: the normaliser (a mark before the text and in
place of every space), the pieces, and a fallback that spells any other character as bytes.
Composed with a text they give a lattice whose arcs are the pieces that match at each
position.  Path weights add and alternatives take the minimum: an arc costs nothing where
its piece may stand and is infinitely dear after a piece that it may not follow.  A byte-pair
model merges greedily, so a piece b may follow a piece a exactly when merging the text of a and
b gives a and b again; with that rule the only path of finite weight is the encoding that the
model defines.

No piece reaches from one word into the next, so the lattice falls apart at word starts and
the paths of repeated words are remembered.
"""

from __future__ import annotations

import itertools
import os
import re
import struct
import sys
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, pandas_udf

from propspark.session import ship_by_value

MARK = "▁"
# Words whose paths are remembered at most, in each Python process, and the longest of them.
REMEMBERED = 150_000
LONGEST_REMEMBERED = 40
# Pairs of pieces of which it is remembered at most whether the second may follow the first.
REMEMBERED_PAIRS = 500_000


class Transducer(dict):
    """Encodes normalised words: a mapping from word to its piece numbers as packed 32-bit integers."""

    def __init__(self, pieces: list[str], scores: list[float], first_byte: int, plain: set[int], prefix: bool):
        super().__init__()
        self.name = uuid.uuid4().hex
        self.prefix = prefix
        self.first_byte = first_byte
        self.ids = {p: k for k, p in enumerate(pieces) if k in plain}
        self.scores = {p: scores[k] for p, k in self.ids.items()}
        # Arcs that leave the same position: the longest one that begins a text, and the next shorter one of each.
        self.longest: dict[str, str] = {}
        for p in self.ids:
            for k in range(2, len(p) + 1):
                self.longest[p[:k]] = p[:k] if p[:k] in self.ids else self.longest.get(p[: k - 1], p[0])
        self.shorter = {p: self.longest.get(p[:-1], p[0]) for p in self.ids if len(p) > 1}
        self.follows: dict[tuple[str, str], bool] = {}
        spelled = lambda k: bytes([k - first_byte]) if first_byte <= k < first_byte + 256 else pieces[k].encode() if k in plain else b""
        self.bytes = [spelled(k) for k in range(len(pieces))]
        self.word = re.compile(self._word_pattern(), re.DOTALL)

    def _word_pattern(self) -> str:
        """A pattern that cuts texts only where no piece reaches across."""
        kind = lambda c: c if c == MARK else "letter" if re.match(r"[^\W\d_]", c) else "digit" if re.match(r"[\d_]", c) else "other"
        inside = {(kind(a), kind(b)) for p in self.ids for a, b in zip(p, p[1:])}
        if any(b == MARK != a for a, b in inside):
            return ".+"
        if any(MARK != a != b for a, b in inside):
            return f"{MARK}*[^{MARK}]+|{MARK}+"
        return rf"{MARK}*(?:[^\W\d_]+|[\d_]+|[^\w{MARK}]+)|{MARK}+"

    def merged(self, text: str) -> list[str]:
        """Join neighbours, the best-scored piece first and from the left, until none forms a piece."""
        score, never = self.scores.get, -np.inf
        parts = list(text)
        pairs = [score(a + b, never) for a, b in zip(text, text[1:])]
        while pairs and (best := max(pairs)) != never:
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(pairs):
                pairs[at] = score(parts[at] + parts[at + 1], never)
        return parts

    def may_follow(self, a: str, b: str) -> bool:
        """Whether merging leaves piece ``b`` behind piece ``a``; at the start of a word ``a`` is empty."""
        return a + b not in self.ids and self.merged(a + b) == [a, b] if a else self.merged(b) == [b]

    def shortest_path(self, word: str) -> list[int]:
        """Piece numbers on the cheapest path through the lattice of one word.

        All paths of finite weight to a position end in the same piece, so the search goes
        on with the longest arc, and a position from which the end was not reached is never
        tried again.
        """
        ids, longest, shorter, follows, size = self.ids, self.longest, self.shorter, self.follows, len(word)
        at, last, path, dead = 0, "", [], set()
        piece = None
        forward = True
        while at < size:
            if forward:  # the longest piece that matches here; a lone character always does
                piece = word[at]
                for end in range(at + 2, size + 1):
                    found = longest.get(word[at:end])
                    if found is None:
                        break
                    piece = found
            while piece:
                fits = follows.get((last, piece))
                if fits is None:
                    if len(follows) > REMEMBERED_PAIRS:
                        follows.clear()
                    fits = follows[last, piece] = self.may_follow(last, piece)
                if fits and at + len(piece) not in dead:
                    break
                piece = shorter.get(piece)
            if forward := piece is not None:
                path.append(piece)
                at += len(piece)
                last = piece
            else:
                dead.add(at)
                piece = path.pop()
                at -= len(piece)
                last = path[-1] if path else ""
                piece = shorter.get(piece)
        try:
            return [ids[piece] for piece in path]
        except KeyError:  # some character is spelled as bytes
            spelled = lambda piece: [ids[piece]] if piece in ids else [self.first_byte + b for b in piece.encode()]
            return [k for piece in path for k in spelled(piece)]

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_REMEMBERED:
            path = self.shortest_path(word)
            return struct.pack(f"={len(path)}i", *path)
        if len(self) > REMEMBERED:  # the words met first are the common ones
            common = dict(itertools.islice(self.items(), REMEMBERED // 4))
            self.clear()
            self.update(common)
        path = self.shortest_path(word)
        self[word] = found = struct.pack(f"={len(path)}i", *path)
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """Piece numbers of a whole text; none for a null or empty one."""
        if not text:
            return np.empty(0, np.int32)
        marked = (MARK if self.prefix else "") + text.replace(" ", MARK)
        return np.frombuffer(b"".join(map(self.__getitem__, self.word.findall(marked))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece numbers: the same machine read backwards."""
        text = b"".join(map(self.bytes.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(MARK, " ")
        return text[1:] if self.prefix and text[:1] == " " else text


def load(path: str | None = None) -> Transducer:
    """Compile a byte-pair SentencePiece model file with byte fallback.

    ``path`` defaults to piece_bpe_32k.model in the folder that TOKENIZER_DIR names.  The file is
    read on the driver; executors get the compiled transducer.
    """
    import sentencepiece

    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = sentencepiece.SentencePieceNormalizer(model_file=path).normalize("ﬁ  Ａ")
    if normal.lstrip(MARK) != f"ﬁ{MARK}{MARK}Ａ":
        raise ValueError(f"{path}: only models that keep characters and spaces as they are can be compiled")
    size = model.vocab_size()
    pieces = [model.id_to_piece(k) for k in range(size)]
    spelled = [k for k in range(size) if model.is_byte(k)]
    if len(spelled) != 256:
        raise ValueError(f"{path}: the model has no byte fallback")
    plain = {k for k in range(size) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))}
    return Transducer(pieces, [model.get_score(k) for k in range(size)], spelled[0], plain, normal[0] == MARK)


def _kept(machine: Transducer) -> Transducer:
    """The copy that this Python process already has, with the paths it found in earlier tasks."""
    held = vars(sys).setdefault("_propspark_transducer", {})
    if machine.name not in held:
        held.clear()
        held[machine.name] = machine
    return held[machine.name]


def _coded(machine: Transducer, texts: pa.Array) -> pa.StructArray:
    """Piece numbers of every text, and whether decoding them gives it back.

    The numbers lie in one buffer: as Python objects those of a whole batch would take many times its size.
    """
    held = _kept(machine)
    numbers, ends, restored = bytearray(), [0], []
    for scalar in texts:
        text = scalar.as_py()
        ids = held.encode(text)
        numbers += ids.tobytes()
        ends.append(len(numbers) // ids.itemsize)
        restored.append(held.decode(ids) == (text or ""))
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(numbers)])
    pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    return pa.StructArray.from_arrays([pieces, pa.array(restored, pa.bool_())], ["pieces", "restored"])


def encoder(machine: Transducer) -> Callable[[Column], Column]:
    """A column function from text to piece numbers; a null text gives an empty array."""
    return lambda text: coder(machine)(text)["pieces"]


def coder(machine: Transducer) -> Callable[[Column], Column]:
    """A column function from text to its piece numbers and whether decoding them gives the text back.

    A null text counts as an empty one.  Each text is encoded once.
    """
    ship_by_value(__name__)

    @arrow_udf("pieces array<int>, restored boolean")
    def code(texts: pa.Array) -> pa.Array:
        return _coded(machine, texts)

    return code


def decoder(machine: Transducer) -> Callable[[Column], Column]:
    """A column function from piece numbers to text; null numbers give a null text."""
    ship_by_value(__name__)

    @pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else machine.decode(x))

    return decode
