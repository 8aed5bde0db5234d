"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again as the next stage's documents. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import jaccard_join, line_dedup, packing, queries, repeated_passages, toxicity
from dockflow.session import work_dir
from dockflow.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject. It is fitted on
    the labelled documents outside the held-out third."""
    labels = spark.read.schema("doc_id long, quality int, toxic int").parquet(table_path(tables_dir, "labels"))
    model = toxicity.fit_documents(docs, labels.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1))
    return toxicity.score_documents(docs, model).where(F.col("toxicity") < toxicity.THRESHOLD).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those that had nothing
    else go. Null, empty and blank texts repeat nothing and stay."""
    has_words = F.trim(F.coalesce("text", F.lit("")), F.lit(line_dedup.BLANKS)) != ""
    left = line_dedup.drop_repeated_lines(docs.withColumn("had_words", has_words))
    return _recount(left.where(has_words | ~F.col("had_words")), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near copies: 80 percent and more of
    the runs of five words in common."""
    groups = jaccard_join.group_documents(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words and more of earlier ones; those
    that had nothing else go. Texts without words stay."""
    left = repeated_passages.remove_repeated_passages(docs, window=50)
    return _recount(left.where("n_removed < n_words or n_words = 0"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 2,048 tokens."""
    return packing.pack(queries.sequence_pieces(docs), capacity=2048)


def _recount(left: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the length of what is left; a null text has
    none and keeps its number."""
    return left.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = queries.documents(spark, tables_dir)
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
