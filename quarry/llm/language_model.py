"""Score documents with an n-gram language model of their own corpus.

The model is a table of word-pair counts and one of word counts. A word after
its predecessor scores the share of the predecessor's occurrences that it
follows; without a predecessor, or if the pair is too rare for the table, it
scores 0.4 times the word's share of all words ("stupid backoff"). Documents are exploded into pairs,
which are joined to the tables by hash and summed per document. The hashes are
worked through in several passes, so that temporary files stay small.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mixed, slices, word_hashes
from quarry.session import discard, stage

BACKOFF = 0.4
# What texts are counted by, and the columns of each count.
COUNTS = {
    "word": "word long, times int",
    "pair": "pair long, previous long, word long, times int",
    "document": "doc_id long, pair long, times int",
}


def _count_batches(batches: Iterator[pa.RecordBatch], by: str, part: int = 0, parts: int = 1) -> Iterator[pa.RecordBatch]:
    """Count words, or the word pairs of one part of all hashes, over a few
    texts or for each document. A first word has ``previous`` 0."""
    names = [field.split()[0] for field in COUNTS[by].split(", ")]
    for batch in slices(batches, 1):
        words, _, _, first = word_hashes(batch.column(1))
        previous = np.append(np.uint64(0), words)[:-1]
        previous[first[:-1][first[:-1] < first[1:]]] = 0
        pair = mixed(previous * np.uint64(3) + words)
        chosen = slice(None) if by == "word" else np.flatnonzero(pair % np.uint64(parts) == part)
        found = {"word": words[chosen], "previous": previous[chosen], "pair": pair[chosen]}
        key = found["word" if by == "word" else "pair"]
        if not len(key):
            continue
        doc = np.repeat(np.arange(len(batch)), np.diff(first))[chosen] if by == "document" else np.zeros(len(key), int)
        order = np.lexsort((key, doc)) if by == "document" else np.argsort(key)
        key, doc = key[order], doc[order]
        new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])))
        columns = {name: pa.array(values[order[new]].view(np.int64)) for name, values in found.items() if name in names}
        columns["doc_id"], columns["times"] = batch.column(0).take(pa.array(doc[new])), pa.array(np.diff(np.append(new, len(key))).astype(np.int32))
        yield pa.record_batch([columns[name] for name in names], names)


def backoff_scores(docs: DataFrame, min_pair_count: int = 1, passes: int = 3) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``).

    Counts come from all of ``docs``, and all of them are used unless
    ``min_pair_count`` leaves out pairs seen less often. Returns ``doc_id``, ``n_words`` and
    ``score``, the mean natural logarithm per word (higher: more usual), null
    for null texts and those without words. Rows with an equal ``doc_id``
    should be made distinct before; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))

    def counted(by: str, part: int = 0) -> DataFrame:
        return texts.mapInArrow(partial(_count_batches, by=by, part=part, parts=passes), COUNTS[by])

    words = stage(counted("word").groupBy("word").agg(F.sum("times").alias("count")), "word-counts")
    total = words.agg(F.sum("count")).first()[0] or 0
    follows = F.col("previous") != 0
    # A pair has one predecessor and one word, so any aggregate keeps them.
    pair_count, kept = F.sum("times").alias("pair_count"), lambda *names: [F.max(name).alias(name) for name in names]
    sums = []
    for part in range(passes):
        pairs = counted("pair", part)
        if min_pair_count <= 1:
            # Whether a pair is scored by its predecessor doesn't depend on its count, so only the word that counts is sent.
            counts = (pairs.select("pair", "times", follows.alias("known"), F.when(follows, F.col("previous")).otherwise(F.col("word")).alias("word"))
                      .groupBy("pair").agg(pair_count, *kept("known", "word")))
        else:
            known = follows & (F.col("pair_count") >= min_pair_count)
            counts = (pairs.groupBy("pair").agg(pair_count, *kept("previous", "word"))
                      .select("pair", "pair_count", known.alias("known"), F.when(known, F.col("previous")).otherwise(F.col("word")).alias("word")))
        score = F.when(F.col("known"), F.log(F.col("pair_count") / F.col("count"))).otherwise(F.log(F.col("count") * (BACKOFF / max(total, 1))))
        table = stage(counts.join(words, "word").select("pair", score.cast("float").alias("score")), "pair-scores")
        sums.append(stage(counted("document", part).join(table, "pair").groupBy("doc_id")
                          .agg(F.sum("times").alias("n_words"), F.sum(F.col("times") * F.col("score")).alias("sum")), "document-scores"))
        discard(table)
    scores = reduce(DataFrame.union, sums).groupBy("doc_id").agg(
        F.sum("n_words").alias("n_words"), (F.sum("sum") / F.sum("n_words")).alias("score"))
    return docs.select("doc_id").join(scores, "doc_id", "left").select("doc_id", F.coalesce("n_words", F.lit(0)).alias("n_words"), "score")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document."""
    return backoff_scores(spark.read.parquet(f"{data_dir}/documents.parquet"))
