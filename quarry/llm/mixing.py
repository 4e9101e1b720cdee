"""Mix sources of text to target weights.

Each source has a target, in words. Its documents, in an order set by a hash,
form a stream that starts over when it ends; the mix takes the first words of
it, up to the target. The streams are cut into blocks of equal size, and the
blocks are dealt to output shards by a splitting tree: from the root down, half
of a node's shards get a random draw, without replacement, of the node's blocks
of each source, so every shard gets an exact number of blocks and about the
right mix. Within a shard, the documents of all its blocks are shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stage

MAX_SOURCES = 100_000
SLICES = 8192


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """Targets of ``sources`` (``source``, ``source_size``), which share the
    sum of all sizes.

    In order of their names, null last, sources take the ``weights`` in turn.
    None gets over ``max_repeats`` times its size: what exceeds that goes to
    the others by weight. Adds ``source_no`` and ``target``.
    """
    every = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sources.withColumn("source_no", number)
               .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights)))
               .withColumn("most", F.lit(float(max_repeats)) * F.col("source_size")))
    fills_up = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before, rest = fills_up.rowsBetween(Window.unboundedPreceding, -1), fills_up.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest))
    levels = weighed.withColumn("level", level).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    return levels.select("source", "source_no", "source_size",
                         F.when(F.col("full"), F.col("most"))
                         .otherwise(F.max(F.when(~F.col("full"), F.col("level"))).over(every) * F.col("weight")).alias("target"))


def shard_quotas(blocks: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source in each shard (``shards`` rows): a draw without
    replacement, halved again and again. Shards' sizes differ by one at most."""
    random, total = np.random.default_rng(seed), int(blocks.sum())

    def split(own: np.ndarray, first: int, last: int) -> list[np.ndarray]:
        if last - first == 1:
            return [own]
        middle = (first + last) // 2
        left = total * middle // shards - total * first // shards
        drawn = np.zeros_like(own)
        pool, wanted = int(own.sum()), left
        for i, n in enumerate(own.tolist()):
            pool -= n
            drawn[i] = random.hypergeometric(n, pool, wanted) if n and wanted else 0
            wanted -= int(drawn[i])
        return split(drawn, first, middle) + split(own - drawn, middle, last)

    return np.array(split(blocks.astype(np.int64), 0, shards))


def _row_number(text_hash: Column) -> Column:
    """Tells rows with an equal ``doc_id`` apart, from 1; equal rows are interchangeable."""
    return F.row_number().over(Window.partitionBy("doc_id").orderBy("source", text_hash))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3, shards: int = 64,
                block_words: int = 100_000, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Choose what a mix of ``docs`` (``doc_id``, ``source``, ``text``) takes.

    Returns two tables. The first has ``doc_id``, ``copy``, ``source``, ``size``,
    ``source_size`` and ``target`` of every row; ``copy`` numbers the rows with an
    equal ``doc_id``, each of which is a document of its own. The second lists
    what the mix takes: ``doc_id``, ``copy``, ``repeat`` (from 0), ``first_word``
    and ``n_words`` of the document, the ``shard`` it goes to, and its ``place``
    there, by which a shard is sorted. A document is cut only where a block or a
    source's target ends. Documents without words are never taken, and an empty
    table gives two empty ones. There may be at most ``MAX_SOURCES`` sources.
    """
    spark = docs.sparkSession
    sized = (docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
             .withColumn("copy", _row_number(F.col("text_hash"))).drop("text_hash")
             .withColumn("at", F.xxhash64("doc_id", F.when(F.col("copy") > 1, F.col("copy")), F.lit(seed))))
    # Four steps below read the sizes; the texts are read once.
    sized = stage(sized.withColumn("slice", F.pmod("at", F.lit(SLICES))), "document-sizes")
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), weights, max_repeats)
    known = targets.orderBy("source_no").limit(MAX_SOURCES + 1).collect()
    if len(known) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    schema = "source string, source_no int, source_size long, target double"
    targets = spark.createDataFrame([(r["source"], r["source_no"], r["source_size"], r["target"]) for r in known], schema)
    blocks = np.array([-(-round(r["target"] or 0) // block_words) for r in known], np.int64)
    ends = np.cumsum(shard_quotas(blocks, shards, seed), axis=0).T.tolist() if known else []
    dealt = spark.createDataFrame([(i, e) for i, e in enumerate(ends)], "source_no int, shard_ends array<long>")

    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("slice_start"))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    described = sized.join(F.broadcast(targets), same(sized, targets)).drop(targets["source"])
    placed = described.where("size > 0").join(slices, same(described, slices) & (described["slice"] == slices["slice"])).drop(slices["source"]).drop(slices["slice"])
    within = Window.partitionBy("source", "slice").orderBy("at", "doc_id", "copy").rowsBetween(Window.unboundedPreceding, -1)
    taken = (placed.withColumn("start", F.col("slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0)))
             .withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(max_repeats))))
             .withColumn("start", F.col("start") + F.col("repeat") * F.col("source_size"))
             .withColumn("end", F.least(F.col("start") + F.col("size"), F.round("target").cast("long"))).where("end > start")
             .withColumn("block", F.explode(F.sequence(F.expr(f"start div {block_words}"), F.expr(f"(end - 1) div {block_words}"))))
             .withColumn("from", F.greatest("start", F.col("block") * block_words))
             .withColumn("n_words", F.least("end", (F.col("block") + 1) * block_words) - F.col("from")))
    taken = taken.join(F.broadcast(dealt), "source_no").select(
        "doc_id", "copy", "repeat", (F.col("from") - F.col("start")).alias("first_word"), "n_words",
        F.size(F.filter("shard_ends", lambda e: e <= F.col("block"))).alias("shard"),
        F.struct(F.xxhash64("source_no", "from", F.lit(seed)).alias("drawn"), F.xxhash64("source_no", "block", F.lit(seed)).alias("block"),
                 F.col("from").alias("word")).alias("place"))
    return described.select("doc_id", "copy", "source", "size", "source_size", "target"), taken


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes. Sources weigh
    5, 2 and 1 in turn; no document is taken more than three times."""
    docs, taken = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"), weights=(5, 2, 1), max_repeats=3)
    words = taken.groupBy("doc_id", "copy").agg(F.sum("n_words").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards"))
    return docs.join(words, ["doc_id", "copy"], "left").select("doc_id", "size", "source_size", "target",
                                                     F.coalesce("taken", F.lit(0)).alias("taken"), "shards")


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: rows of ``docs`` as often as the mix takes them, with all
    their columns, in the order of shards and of places in them.

    A document that is cut appears with the words the mix takes, separated by
    single spaces; ``n_chars``, if there is one, follows the text.
    """
    described, taken = mix_sources(docs, **options)
    parts = taken.groupBy("doc_id", "copy", "repeat").agg(
        F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"), F.min(F.struct("shard", "place")).alias("to"))
    parts = (parts.join(described.select("doc_id", "copy", "size"), ["doc_id", "copy"])
             .groupBy("doc_id").agg(F.collect_list(F.struct("copy", "first_word", "n_words", "size", "to")).alias("parts")))
    # The documents' own columns stay in a struct, where their names can't clash.
    rows = (docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc"))
            .withColumn("copy", _row_number(F.col("text_hash"))).join(parts, "doc_id")
            .select("doc", F.explode(F.filter("parts", lambda part: part["copy"] == F.col("copy"))).alias("part")))
    words = F.regexp_extract_all("doc.text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.col("part.n_words") < F.col("part.size")
    text = F.when(cut, F.array_join(F.slice(words, F.col("part.first_word").cast("int") + 1, F.col("part.n_words").cast("int")), " ")).otherwise(F.col("doc.text"))
    rows = rows.select("part.to", "doc", text.alias("text"), cut.alias("cut")).withColumn("doc", F.col("doc").withField("text", F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("cut"), F.char_length("text")).otherwise(F.col("doc.n_chars")).cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("doc", F.col("doc").withField("n_chars", n_chars))
    return rows.select("to", "doc").repartition("to.shard").sortWithinPartitions("to").select("doc.*")
