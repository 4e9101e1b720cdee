"""Exact copies of documents, found by progressive refinement.

Most documents are unique, and little needs to be known of them to see it.
Lengths are compared first, then hashes of the first characters among texts of
one length, and only texts that still look alike are hashed in full.

Which keys more than one document holds is passed from step to step as a
filter of fixed size: one bit for each of ``FILTER_BITS`` hash values. It can
be copied to every task however large the corpus is, so texts are never
shuffled. Two keys may share a bit; that only sends a unique text one step on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import discard, stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"
PREFIX_CHARS = 128
# 8 MB. With more repeated keys than bits, the filter lets everything through.
FILTER_BITS = 1 << 26


def _slot(*key: str) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(FILTER_BITS))


def _shared(rows: DataFrame, *key: str) -> DataFrame:
    """The filter of keys that more than one row holds, in pieces of 4 KB."""
    slots = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(_slot(*key).alias("slot"))
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def _marked(rows: DataFrame, shared: DataFrame, *key: str) -> DataFrame:
    """``rows`` with ``alike``: whether the filter holds their key."""
    at = F.bitmap_bit_position("_slot")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("_slot", _slot(*key)).withColumn("piece", F.bitmap_bucket_number("_slot"))
            .join(F.broadcast(shared), "piece", "left")
            .withColumn("alike", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)))
            .drop("piece", "bits", "_slot"))


def exact_copies(docs: DataFrame, with_digest: bool = False) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) that hold the same text.

    Texts are the same if they are identical once every run of ASCII white
    space is one space; a null text counts as empty. Returns one row per row of
    ``docs``: ``doc_id``, ``keep_id`` (the smallest ``doc_id`` with this text),
    ``group_size`` (rows with this text) and ``kept`` (whether it is that one).
    ``with_digest`` adds ``text_sha256`` of the normalised text, for which every
    text is hashed in full.

    Rows that repeat an id and its text count in ``group_size`` and share one
    answer. Texts may have any length, an empty table gives an empty result,
    and other columns are ignored.
    """
    texts = docs.select("doc_id", F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("text"))
    texts = texts.select("*", F.length("text").alias("length"), F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("prefix"))
    starts = stage(texts.select("length", "prefix"), "text-starts")
    alike = _marked(starts, _shared(starts, "length"), "length").where("alike")
    shared = stage(_shared(alike, "length", "prefix"), "shared-starts")
    discard(starts)

    digest = F.sha2("text", 256)
    extra = [digest.alias("text_sha256")] if with_digest else []
    found = stage(_marked(texts, shared, "length", "prefix")
                  .select("doc_id", F.when(F.col("alike"), digest).alias("whole"), *extra), "text-hashes")
    discard(shared)
    groups = stage(found.where("whole is not null").groupBy("whole")
                   .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"), "copies")
    repeated = found.where("whole is not null").join(groups, "whole", "left")
    alone = found.where("whole is null").withColumns({"keep_id": F.lit(None).cast("long"), "group_size": F.lit(None).cast("long")})
    keep = F.coalesce("keep_id", "doc_id")
    return (repeated.unionByName(alone)
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
                    keep.eqNullSafe(F.col("doc_id")).alias("kept"), *(["text_sha256"] if with_digest else [])))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies among all documents, with the digest of every text."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), with_digest=True)
