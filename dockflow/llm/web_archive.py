"""Archiving of crawled pages with repeated payloads stored once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm import warc
from dockflow.session import work_dir

RECORD_PREFIX = "urn:page:"


def page_records(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """WARC records of ``pages`` (``page_id``, ``url``, ``html``).

    Of pages with equal payloads of ``min_bytes`` and more, the one with the
    largest id is the response and the others are revisits of it; smaller
    payloads are all stored. A null html is an empty payload. Pages without an id,
    and those that share the largest one, are all stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("uri"), payload.alias("payload")) \
        .withColumns({"payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    repeated = hashed.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest") \
        .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("payload_digest", "first")
    # A stored table lets the join split a payload that very many pages share.
    folder = work_dir(pages.sparkSession, "repeated-payloads")
    repeated.write.parquet(folder)
    repeated = pages.sparkSession.read.schema(repeated.schema).parquet(folder)
    joined = hashed.join(repeated, "payload_digest", "left")
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    return joined.select(
        F.concat(F.lit(RECORD_PREFIX), F.col("page_id")).alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "uri",
        F.when(revisit, F.concat(F.lit(RECORD_PREFIX), F.col("first"))).alias("refers_to"),
        "payload_digest", "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to WARC archives in ``folder`` and return their records
    as read back."""
    spark = pages.sparkSession
    warc.register(spark)
    page_records(pages).write.format("warc").mode("append").save(folder)
    return spark.read.format("warc").load(folder)
