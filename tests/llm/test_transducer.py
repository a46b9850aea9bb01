"""Piece numbers against the sentencepiece library, and exact round trips."""

import os
import random
import tracemalloc

import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece

from propspark.llm import transducer


@pytest.fixture(scope="module")
def machine():
    return transducer.load()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


ODD = ["", " ", "   ", "a", " a ", "a  b   c", "\n\n x\t\r\n", "ﬁ Ａ é 漢字 😀 ́", "aaaaaaaaaaaaaaaaaaaaaaaaa", "<s> </s> <unk> <0x41>", "\x00\x7f", "1234567890" * 5, "https://a.example/b?c=d&e", "=" * 70 + " " * 40 + "end"]


def test_equals_the_library(machine, library):
    r = random.Random(3)
    letters = "etaoin shrdlu.,\n  éß漢😀THE(){}_019▁"
    texts = ODD + ["".join(r.choices(letters, k=r.randrange(60))) for _ in range(1500)]
    for text in texts:
        assert machine.encode(text).tolist() == library.encode(text), repr(text)


def test_round_trip_of_stored_texts(spark, medium, machine, library):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("text")
    coded = docs.select("text", transducer.encoder(machine)("text").alias("ids"))
    rows = coded.select("text", "ids", transducer.decoder(machine)("ids").alias("back")).toPandas()
    assert (rows["text"] == rows["back"]).all()
    assert [list(x) for x in rows["ids"][:300]] == library.encode(rows["text"][:300].tolist())


def test_odd_rows(spark, machine):
    docs = spark.createDataFrame(pd.DataFrame({"text": [None, "", "x" * 100_000, "word " * 100_000]}), "text string")
    rows = docs.select("text", transducer.encoder(machine)("text").alias("ids")).select("text", "ids", transducer.decoder(machine)("ids").alias("back")).collect()
    assert [r["back"] for r in rows] == [r["text"] or "" for r in rows]
    coded = docs.select("text", transducer.coder(machine)("text").alias("coded")).select("coded.pieces", "coded.restored", "coded.pieces")
    assert coded._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython [code(") == 1
    assert [(r[0], r[1]) for r in coded.collect()] == [(r["ids"], True) for r in rows]


def test_numbers_of_a_batch_stay_packed(machine, library):
    texts = ["one two three " * 5000, None, "", "é"] * 50
    code = transducer.coder(machine).func
    code(pa.array(texts[:4]))  # the words are known from here on
    tracemalloc.start()
    coded = code(pa.array(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    pieces = coded.field("pieces")
    assert [x.as_py() for x in pieces[:4]] == [library.encode(text or "") for text in texts[:4]]
    assert coded.field("restored").to_pylist() == [True] * 200
    assert peak < 4 * 4 * len(pieces.flatten())  # four bytes each, and room for the text at hand
