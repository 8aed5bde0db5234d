"""The corpus operators applied to the tables of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (
    host_reputation, jaccard_join, line_dedup, packing, piece_transducer, quality_rules, repeated_passages,
    similar_vectors, token_records, toxicity, web_archive, whitening)
from dockflow.session import work_dir
from dockflow.sources.tables import table_path


# Rules on hosts and paths that come before the reputation of a host.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _read(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, "documents", "doc_id long, text string, lang string, source string, n_chars long")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_rules.judge(documents(spark, tables_dir).select("doc_id", "text"))
    return judged.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")], "base_failed", "kept")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tokenized documents as binary records and describe each from
    the files."""
    index = token_records.write_sequences(
        documents(spark, tables_dir), work_dir(spark, "token-records"), _tokenizer("word_bpe_49k.json"), end_id=1)
    return token_records.read_sequences(index)


def sequence_pieces(docs: DataFrame) -> DataFrame:
    """Tokenized documents in pieces that fit a sequence of 2,048 tokens."""
    return packing.token_pieces(docs, _tokenizer("byte_bpe_50k.json"), end_id=0, capacity=2048)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of at most 2,048 tokens over all documents."""
    return packing.pack(sequence_pieces(documents(spark, tables_dir)), capacity=2048)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and describe the records read back. Digest and size
    of a response are those of the payload read, of a revisit its header's."""
    pages = _read(spark, tables_dir, "pages", "page_id long, url string, html string")
    records = web_archive.archive_pages(pages, work_dir(spark, "web-archive"))
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def vector_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return similar_vectors.link_vectors(
        _read(spark, tables_dir, "embeddings", "vec_id long, embedding array<float>, label int"), cosine=0.95)


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    kept = repeated_passages.remove_repeated_passages(documents(spark, tables_dir).select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \t-\r]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode(words, "UTF-8"), 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of documents by their 4-word shingles."""
    return jaccard_join.group_documents(documents(spark, tables_dir), n=4, percent=85)


def line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document repeat an earlier line."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    repeats = line_dedup.repeated_lines(docs).groupBy("doc_id").agg(
        F.count("*").alias("n_removed"), F.sort_array(F.collect_list("line_no")).alias("removed_lines"))
    return docs.select("doc_id", F.size(F.split(F.coalesce("text", F.lit("")), "\n")).cast("long").alias("n_lines")) \
        .join(repeats, "doc_id", "left").select(
            "doc_id", "n_lines", F.coalesce("n_removed", F.lit(0)).alias("n_removed"), "removed_lines")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _read(spark, tables_dir, "labels", "doc_id long, quality int, toxic int")
    model = toxicity.fit_documents(docs, labels.where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def piece_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into word pieces and decode it again."""
    model_file = _tokenizer("piece_bpe_32k.model")
    encoded = piece_transducer.encode_documents(documents(spark, tables_dir), model_file)
    return piece_transducer.describe_encoded(encoded, model_file)


def is_junk_page(html: Column) -> Column:
    """Whether a page has next to no text, or symbols in over a tenth of its
    words; null without a page."""
    text = F.regexp_replace(html, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    odd = F.regexp_count(text, F.lit(r"[#*$%|]+[^\x20\x09-\x0D#*$%|]*"))
    return (words < 50) | (odd * 10 > words)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url, by rule or by how many pages of its host
    are junk."""
    pages = _read(spark, tables_dir, "pages", "page_id long, url string, html string")
    hosts = host_reputation.rate_hosts(pages.select("url", is_junk_page(F.col("html")).alias("bad")))
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return host_reputation.judge_urls(pages.select("page_id", "url"), hosts, rules) \
        .select("page_id", "host", "path", "rule", "verdict")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 leading whitened components of every embedding.

    Entries are rounded down to 64ths and moved far from zero. Vectors with a
    null or non-finite entry, or one beyond 2**50, are left out.
    """
    vectors = _read(spark, tables_dir, "embeddings", "vec_id long, embedding array<float>, label int")
    whole = vectors.where(F.forall("embedding", lambda c: F.coalesce(F.abs(c) < 2.0**50, F.lit(False)))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000).alias("x"))
    return whitening.whiten(whole, components=16)
