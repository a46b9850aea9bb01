"""Jobs that apply the operators of this package to a folder of tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propspark.llm import alignment, decontamination, jaccard, language_model, licences, main_text, mixing, quality, repeats, transducer, vector_search
from propspark.session import stored

# What `top_vectors` returns, as SQL for DuckDB.
TOP_VECTORS_SQL = (files(__package__) / "top_vectors.sql").read_text()

# Documents that score below this are taken for poor ones.
KEEP_SCORE = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingle sets have a similarity of 0.85 or more."""
    return jaccard.similar_groups(_table(spark, folder, "documents"), n=4, percent=85)


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest integer inner product."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", vector_search.quantised("embedding").alias("vector"))
    return vector_search.top_k(vectors, F.expr("vec_id % 50 = 0"), k=5)


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones outside the held-out fifth."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", F.col("n_chars").cast("double").alias("n_chars"))
    labels = _table(spark, folder, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    score = quality.score(quality.fit_on(docs, labels))
    scored = docs.select("doc_id", _held_out().alias("held_out"), score("text", "n_chars").alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= KEEP_SCORE, 1).otherwise(0))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece numbers of every whole text, and whether decoding them restores it."""
    coded = _table(spark, folder, "documents").select("doc_id", transducer.coder(transducer.load())("text").alias("coded"))
    return coded.select("doc_id", "coded.pieces", F.size("coded.pieces").cast("bigint").alias("n_pieces"), "coded.restored")


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and where it lies."""
    items = decontamination.split_items(_table(spark, folder, "benchmark"))
    return decontamination.matches(_table(spark, folder, "documents"), items)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every stored page as plain text."""
    return main_text.extract(_table(spark, folder, "pages"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements and passages of every document, with their number, places and labels."""
    exact = F.filter("found", lambda m: m["exact"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda m: m["label"]))), ",")
    found = licences.scan(_table(spark, folder, "documents")).withColumn("stated", exact)
    return found.select(
        "doc_id",
        "n_words",
        F.size("stated").cast("bigint").alias("n_base"),
        F.get("stated", F.lit(0))["first_word"].alias("first_word"),
        F.array_max(F.transform("stated", lambda m: m["first_word"])).alias("last_word"),
        labels("stated").alias("base_labels"),
        labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well a bigram model of all documents predicts each of them."""
    return language_model.score(_table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens lie over each other in every document, and how usual their links are."""
    aligned = alignment.align(_table(spark, folder, "documents"))
    hashed = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    rows = stored(aligned.withColumn("groups_sha256", hashed).drop("groups"), "alignment")
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return alignment.link_strengths(rows).select(columns)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """The number of periodic stretches of each text, the one with most periods, and hashes of all stretches and of the text without them."""
    found = repeats.collapse(docs)
    run = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    # Two different ratios of word counts are never the same double.
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), -r["start"], -r["period"], r.alias("run"))))["run"]
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda r: F.concat(run(r), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mixture takes in which sources weigh 5, 2 and 1 in turn."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    docs = stored(docs, "mixing")
    copies = mixing.with_copies(docs, mixing.plan(docs))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
