"""Turns raw documents into tokenised training text, stage by stage.

Poor documents go first, then all but one of each group of near duplicates, then documents that
hold benchmark items; what is left is encoded.  Every stage takes the session, its
predecessor's documents and the folder with the other tables, and each result is written
before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.llm import decontamination, jaccard, quality, transducer
from propspark.llm.jobs import KEEP_SCORE
from propspark.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    score = quality.score(quality.fit_on(docs, labels))
    return docs.where(score("text", F.col("n_chars").cast("double")) >= KEEP_SCORE)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a five-word shingle similarity of 0.8 or more.

    The smallest doc_id of a group stays; documents without an id stay.
    """
    groups = jaccard.similar_groups(docs, n=5, percent=80)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = decontamination.split_items(spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.where(F.size(decontamination.leaked_items(items)) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as SentencePiece numbers; `restored` tells whether decoding them gives the text back.

    Null and empty texts have no pieces.
    """
    coded = docs.select("doc_id", "lang", "source", transducer.coder(transducer.load())("text").alias("coded"))
    return coded.select("doc_id", "lang", "source", "coded.pieces", F.size("coded.pieces").cast("bigint").alias("n_pieces"), "coded.restored")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_similar),
    ("benchmark decontamination", drop_leaked),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs
