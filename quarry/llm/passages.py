"""Remove passages that repeat across documents.

Texts are read as runs of eight words (grams). A sample of them, the smallest
hash of every few neighbours, is looked up across documents first. The choice
depends on the words around a gram alone, so any 20 words in a row that two
documents share have a sample in common. Near the samples that repeat, every
gram is looked up, which gives the repeated text to the word. Stretches on both
sides of an edit are joined while enough of the whole repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import sequence_hashes, slices, word_hashes
from quarry.session import discard, stage

GRAM = 8
SHINGLE_WORDS = 5
# Copies with a Jaccard similarity of 0.8 have this many words in a row in common.
UNBROKEN = 20
# From a sample over the rest of its run and an edited word to the last gram of
# a run too short for a sample of its own.
REACH = 32
PASSAGES = "doc_id long, first_word int, n_words int, first_byte int, last_byte int, kept boolean, copy_of long"


def _sample_batches(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The grams with the smallest hash among any ``window`` neighbours of one text."""
    for batch in slices(batches, 1):
        hashes, _, _, first = word_hashes(batch.column(1))
        count = len(hashes) - GRAM - window + 2
        if count < 1:
            continue
        at = np.arange(count + window - 1)
        grams = sequence_hashes(hashes, at, at + GRAM)
        doc = np.repeat(np.arange(len(batch)), np.diff(first))
        one_text = doc[:count] == doc[-count:]
        smallest = np.minimum.reduce([grams[i:i + count] for i in range(window)])
        chosen = np.zeros(len(grams), bool)
        for i in range(window):
            chosen[i:i + count] |= one_text & (grams[i:i + count] == smallest)
        at = np.flatnonzero(chosen)
        yield pa.record_batch([pa.array(grams[at].view(np.int64)), batch.column(0).take(pa.array(doc[at])),
                               pa.array((at - first[doc[at]]).astype(np.int32))], ["gram", "doc_id", "at"])


def _gram_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All grams near the given samples. ``place`` holds the first word and, in
    its lower half, the first byte."""
    for batch in slices(batches, 1):
        hashes, byte_starts, byte_ends, first = word_hashes(batch.column(1))
        samples = batch.column(2)
        doc = np.repeat(np.arange(len(batch)), samples.value_lengths().to_numpy())
        at = first[doc] + samples.flatten().to_numpy()
        edges = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(edges, np.maximum(at - REACH, first[doc]), 1)
        np.add.at(edges, np.minimum(at + REACH, first[doc + 1] - GRAM) + 1, -1)
        at = np.flatnonzero(np.cumsum(edges) > 0)
        doc = np.searchsorted(first, at, side="right") - 1
        text_start = np.concatenate([[0], np.cumsum(pc.binary_length(batch.column(1)).to_numpy())])[doc]
        yield pa.record_batch([pa.array(sequence_hashes(hashes, at, at + GRAM).view(np.int64)), batch.column(0).take(pa.array(doc)),
                               pa.array((at - first[doc] << 32) + byte_starts[at] - text_start),
                               pa.array((byte_ends[at + GRAM - 1] - text_start).astype(np.int32))], ["gram", "doc_id", "place", "last_byte"])


def _repeated(grams: DataFrame) -> DataFrame:
    """Grams that several documents have, with the first of these."""
    seen = grams.groupBy("gram").agg(F.min("doc_id").alias("copy_of"), F.max("doc_id").alias("last")).where("last > copy_of")
    return grams.join(seen.drop("last"), "gram").drop("gram")


def joined_runs(at: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Longest stretches in which enough shingles repeat, as the numbers of
    their first and last gram. ``at`` has the places of repeated grams in order.

    A stretch and a copy of the same length have ``similarity`` if the share of
    common shingles is ``2 * similarity / (1 + similarity)``. The text at either
    end up to any gap has at least as many repeated shingles as others, so a
    stray gram doesn't draw in what lies between.
    """
    inner = GRAM - SHINGLE_WORDS + 1
    new = np.flatnonzero(np.diff(at) > inner) + 1
    first, last = np.append(0, new), np.append(new, len(at)) - 1
    low, high = at[first], at[last] + inner
    common = np.append(0, np.cumsum(high - low))
    share = 2 * similarity / (1 + similarity)
    from_, to = common[:-1] - share * low, common[1:] - share * high
    before, after = 2 * common[:-1] - low, 2 * common[1:] - high
    ranges = [(0, len(low))]
    while ranges:
        i, end = ranges.pop()
        if i == end:
            continue
        j = i + np.flatnonzero(to[i:end] >= from_[i] - 1e-6)[-1] + 1
        start = i + int(np.argmin(before[i:j]))
        stop = j - int(np.argmax(after[start:j][::-1]))
        yield int(first[start]), int(last[stop - 1])
        ranges += [(i, start), (stop, end)]


def _passage_batches(batches: Iterator[pa.RecordBatch], similarity: float, min_words: int) -> Iterator[pa.RecordBatch]:
    """Passages of each document: first what earlier documents have too, then
    what else repeats."""
    for batch in batches:
        found = []
        values, ends = batch.column(1).flatten(), np.cumsum(batch.column(1).value_lengths().to_numpy())
        places, last_bytes, copies = (values.field(i).to_numpy() for i in range(3))
        for doc_id, start, end in zip(batch.column(0).to_pylist(), np.append(0, ends), ends):
            order = start + np.argsort(places[start:end])
            place, last_byte, copy_of = places[order], last_bytes[order], copies[order]
            at, free = place >> 32, np.ones(len(order), bool)
            for kept in (False, True):
                rows = np.flatnonzero(free if kept else copy_of < doc_id)
                for i, j in joined_runs(at[rows], similarity) if len(rows) else ():
                    a, b = rows[i], rows[j]
                    if at[b] + GRAM - at[a] >= min_words:
                        found.append((doc_id, at[a], at[b] + GRAM - at[a], place[a] & 0xFFFFFFFF, last_byte[b], kept, copy_of[rows[i:j + 1]].min()))
                        free[np.searchsorted(at, at[a] - GRAM, "right"):np.searchsorted(at, at[b] + GRAM)] = False
        columns = np.array(found, np.int64).reshape(-1, 7).T
        types = [pa.int64(), *[pa.int32()] * 4, pa.bool_(), pa.int64()]
        yield pa.record_batch([pa.array(c).cast(t) for c, t in zip(columns, types)], [f.split()[0] for f in PASSAGES.split(", ")])


def repeated_passages(docs: DataFrame, similarity: float = 0.8, min_words: int = 30, passes: int = 4) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that occur in several documents.

    A passage is a stretch of at least ``min_words`` words (8 or more) whose
    five-word shingles occur in other documents, all or so many that a copy of
    its length has Jaccard similarity ``similarity``. It has at least one run of
    20 words, or ``min_words`` if that is less, without an edit. Parts may come from
    different documents. Returns a row per passage: ``doc_id``, ``first_word``,
    ``n_words``, ``first_byte``, ``last_byte``, ``kept`` (false if earlier
    documents, by ``doc_id``, have it too) and ``copy_of``, the smallest ``doc_id`` with a
    part of it. Null and empty texts have none; rows with an equal ``doc_id`` should be
    made distinct before; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    window = min(UNBROKEN, min_words) - GRAM + 1
    samples = stage(texts.mapInArrow(partial(_sample_batches, window=window), "gram long, doc_id long, at int"), "passage-samples")
    near = stage(_repeated(samples).groupBy("doc_id").agg(F.collect_list("at").alias("samples")), "passage-places")
    discard(samples)
    grams = stage(texts.join(near, "doc_id").select("doc_id", "text", "samples")
                  .mapInArrow(_gram_batches, "gram long, doc_id long, place long, last_byte int"), "passage-grams")
    discard(near)
    # Grams are looked up in passes over their hashes, so that temporary files stay small.
    parts = [stage(_repeated(grams.where(F.pmod("gram", F.lit(passes)) == part)), "repeated-grams") for part in range(passes)]
    discard(grams)
    found = stage(reduce(DataFrame.union, parts).groupBy("doc_id").agg(F.collect_list(F.struct("place", "last_byte", "copy_of")).alias("grams"))
                  .mapInArrow(partial(_passage_batches, similarity=similarity, min_words=min_words), PASSAGES), "passages")
    for part in parts:
        discard(part)
    return found


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the repeated passages that aren't kept. All columns and
    rows stay; ``n_chars``, if there is one, follows the text."""
    removed = (passages.where("not kept").groupBy(F.col("doc_id").alias("removed_from"))
               .agg(F.sort_array(F.collect_list(F.struct("first_byte", "last_byte"))).alias("gaps")))
    raw, gaps = F.col("text").cast("binary"), F.col("gaps")
    starts = F.concat(F.array(F.lit(0)), gaps["last_byte"])
    ends = F.concat(gaps["first_byte"], F.array(F.octet_length("text")))
    left = F.array_join(F.zip_with(starts, ends, lambda a, b: F.substring(raw, a + 1, b - a).cast("string")), "")
    # The documents' own columns stay in a struct, where their names can't clash.
    cut = (docs.select("doc_id", "text", F.struct("*").alias("doc")).join(removed, F.col("doc_id") == F.col("removed_from"), "left")
           .select("gaps", F.col("doc").withField("text", F.when(gaps.isNull(), F.col("text")).otherwise(left)).alias("doc")))
    if "n_chars" in docs.columns:
        n_chars = F.when(gaps.isNull(), F.col("doc.n_chars")).otherwise(F.char_length("doc.text")).cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("doc", F.col("doc").withField("n_chars", n_chars))
    return cut.select("doc.*")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat across all documents."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
