"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before kept, as read from Parquet, and
the folder of the other tables.  All but the last return documents with the columns
they came with; the last returns token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.llm import byte_bpe, decontamination, language, quality_model, shingle_join
from channelscope.llm.storage import bound_batches, new_folder, read_table, scratch, stored

# A text further than this from every language is in none of them.
LEAST_LANGUAGE_SCORE = 0.2
# Near copies share 80 percent or more of their five-word shingles.
COPY_SHINGLE_WORDS = 5
COPY_MIN_PERCENT = 80


def _place() -> Column:
    """Where a document stands in its files, in numbers: unlike doc_id alone, never
    repeated."""
    file = F.xxhash64(F.col("_metadata.file_path"))
    return F.struct("doc_id", file.alias("file"), F.col("_metadata.row_index").alias("row"))


def _without(docs: DataFrame, find: Callable[[], DataFrame], name: str) -> DataFrame:
    """``docs`` less those at the places (column ``place``) that ``find`` returns.  What
    the search stores is deleted once they are written."""
    path = new_folder(docs.sparkSession, name)
    with scratch(docs.sparkSession):
        removed = stored(find().select("place"), name, path)
    placed = docs.select(F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("doc"), _place().alias("place"))
    return placed.join(removed, "place", "left_anti").select("doc.*")


def _whole(docs: DataFrame) -> DataFrame:
    """Each document in one column ``doc``, beside the columns that models read."""
    return docs.select(F.struct(*[F.col(f"`{x}`") for x in docs.columns]).alias("doc"), "doc_id", "text")


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts in no known language, empty ones included."""
    bound_batches(spark)
    found = language.identify_languages(_whole(docs), language.learned_profiles(docs))
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("doc.*")


def classify_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops texts that the quality model takes for bad ones."""
    bound_batches(spark)
    measured = stored(quality_model.with_statistics(docs.select("doc_id", "text")).drop("text"), "statistics")
    model = quality_model.learned_quality(measured, read_table(spark, root, "labels"))
    scored = quality_model.score_quality(quality_model.with_statistics(_whole(docs)), model)
    return scored.where("predicted = 1").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""

    def copies() -> DataFrame:
        placed = docs.select(_place().alias("doc_id"), "text")
        groups = shingle_join.similar_documents(placed, COPY_SHINGLE_WORDS, COPY_MIN_PERCENT)
        return groups.where("doc_id <> component_id").withColumnRenamed("doc_id", "place")

    return _without(docs, copies, "copies")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""

    def contaminated() -> DataFrame:
        placed = docs.select(_place().alias("doc_id"), "text")
        found = decontamination.find_contamination(placed, read_table(spark, root, "benchmark"))
        return found.where("n_hit > 0").withColumnRenamed("doc_id", "place")

    return _without(docs, contaminated, "contaminated")


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("quality", classify_quality),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``, each written before the next."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
