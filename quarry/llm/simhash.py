"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes, bit by bit, the majority of the hashes
of its word shingles. Fingerprints within ``max_bits`` bits are linked and
linked documents form a group.

Links are found by signatures with one bit left out. Cut into
``max_bits // 2 + 1`` segments, two linked fingerprints have a segment in which
they differ in at most one bit. Each fingerprint is indexed under every segment
as it is, and under every segment with one bit as a wildcard; equal signatures
bring the candidates together, and their whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import paired_blocks, spanning_links
from quarry.llm.components import components
from quarry.session import stage

SEED = 42
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one UTF-8 text; 0 if it has no word.

    Words are separated by ASCII white space and compare without regard to the
    case of A-Z. A text with fewer words than a shingle is a single shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(line)][width - 1:]
    hashes = np.fromiter((xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in zip(starts, ends)), "<u8", len(ends))
    counts = sum(np.unpackbits(hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                 .sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), HASHES_AT_ONCE))
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)), np.uint64, len(batch))
        yield pa.record_batch([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint ``bits`` (as a signed long) of every row
    of ``docs``; a null text counts as empty."""
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(partial(_fingerprint_batches, shingle_words=shingle_words), "doc_id long, bits long"))


def _signatures(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint under its segments: whole (``side`` null), and without
    one bit, whose value is the ``side``. Only opposite sides are then new."""
    cuts = np.linspace(0, 64, max_bits // 2 + 2).astype(int).tolist()
    masks, holes = [], []
    for start, end in zip(cuts, cuts[1:]):
        whole = (1 << end) - (1 << start)
        masks += [whole, *(whole & ~(1 << i) for i in range(start, end))]
        holes += [None, *range(start, end)]
    mask = F.lit(np.array(masks, np.uint64).view(np.int64).tolist())
    hole = F.array(*(F.lit(i).cast("int") for i in holes))
    return (prints.select("bits", "node", F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("i"))
            .select(F.struct("i", F.col("bits").bitwiseAND(F.get(mask, "i")).alias("segment")).alias("signature"),
                    "bits", "node", F.getbit("bits", F.get(hole, "i")).cast("int").alias("side")))


def _link_batches(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each pair of blocks. Fingerprints on the same side of a
    left-out bit, or in the same one of two blocks, meet elsewhere."""
    for batch in batches:
        links = []
        for left, right in zip(batch.column(0), batch.column(1)):
            rows = [left.values, right.values]
            bits, node, side = (np.concatenate([r.field(k).to_numpy(zero_copy_only=False) for r in rows]) for k in range(3))
            bits, apart = bits.view(np.uint64), side
            if np.isnan(side.astype(float)).any():
                apart = np.repeat([0, 1], [len(rows[0]), len(rows[1])]) if len(rows[1]) else np.arange(len(bits))

            def near(i: int, others: np.ndarray, bits=bits, apart=apart) -> np.ndarray:
                return (np.bitwise_count(bits[others] ^ bits[i]) <= max_bits) & (apart[others] != apart[i])

            links += [(node[i], node[j]) for i, j in spanning_links(len(bits), near)]
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group every document of ``docs`` (``doc_id``, ``text``) with those it
    reaches over fingerprints that differ in ``max_bits`` bits or fewer.

    Returns ``doc_id``, ``bits`` and ``component_id``, the group's smallest
    ``doc_id``. Documents with equal fingerprints are compared as one; texts
    without a word share fingerprint 0. Repeated rows stay repeated, an empty
    table gives an empty result, and other columns are ignored.
    """
    prints = stage(fingerprints(docs, shingle_words), "simhash")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    opposite = F.min("side").isNull() | (F.min("side") != F.max("side"))
    pairs = paired_blocks(_signatures(nodes, max_bits), "signature", F.xxhash64("bits"), having=opposite)
    groups = components(pairs.mapInArrow(partial(_link_batches, max_bits=max_bits), "a long, b long"))
    grouped = (nodes.join(groups, "node", "left")
               .select("bits", F.coalesce("component", "node").alias("component_id")))
    return prints.join(grouped.hint("merge"), "bits").select("doc_id", "bits", "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most
    three differing bits. The fingerprint is given as 16 hexadecimal digits."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
