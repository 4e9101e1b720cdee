"""Token ids of a corpus as compact binary files.

Documents are tokenized in ascending ``doc_id`` order and stored as Parquet
rows that hold about a million ids each. A row is a run of whole documents:
its ids, as 32-bit integers, are cut into blocks of a fixed size, each block is
transposed into its four byte planes, and each plane is compressed with
zstandard, since the high bytes of neighbouring ids are alike. The other
columns index the row: its place (``part``, ``chunk``), its documents and the
number of ids of each. Readers of the index never touch the planes.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import stage

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
CACHED_WORDS = 1_000_000
SCHEMA = "part int, chunk int, doc_ids array<long>, n_tokens array<long>, planes array<binary>"


# Where byte-level tokenizers cut a text before they merge bytes.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CUT_INTO_WORDS = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printed Latin-1 characters as they are and
    the other bytes, in order, as the characters from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {b: 256 + i for i, b in enumerate(others)}


class Encoder:
    """A tokenizer that remembers the ids of words.

    Byte-level tokenizers cut a text into words and encode each alone. Their
    pre-tokenizer attaches a single space to the word after it, so a text can
    first be cut before each space that has a printed character on both sides;
    pieces not seen before are cut into words, and new words given to the
    tokenizer's model. Other tokenizers, and texts that spell out a special
    token, go to the tokenizer whole.
    """

    def __init__(self, model: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(model)
        spec = json.loads(model)
        self.by_word = not spec.get("normalizer") and CUT_INTO_WORDS.items() <= (spec.get("pre_tokenizer") or {}).items()
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.letters = _byte_letters()
        self.end = np.array([end_id], "<u4").tobytes()
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    @staticmethod
    def pieces(text: str) -> list[str]:
        words = text.split(" ")
        whole = [w != "" and not w[0].isspace() and not w[-1].isspace() for w in words]
        if all(whole):
            return [words[0], *(" " + w for w in words[1:])]
        out = [words[0]]
        for i in range(1, len(words)):
            a, b = words[i - 1], words[i]
            if a and b and not a[-1].isspace() and not b[0].isspace():
                out.append(" " + b)
            else:
                out[-1] += " " + b
        return out

    def _word(self, word: str) -> bytes:
        tokens = self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        ids = self.words[word] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def __call__(self, text: str) -> bytes:
        """The text's ids, the end id included, as little-endian 32-bit integers."""
        if not self.by_word or any(token in text for token in self.special):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() + self.end
        pieces = self.pieces(text) if text else []
        found = list(map(self.known.get, pieces))
        if None in found:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                self.words.clear()
            for i, piece in enumerate(pieces):
                if found[i] is None:
                    ids = self.known.get(piece)
                    if ids is None:
                        ids = self.known[piece] = b"".join([self.words.get(w) or self._word(w) for w in WORDS.findall(piece)])
                    found[i] = ids
        return b"".join(found) + self.end


_encoders: dict[tuple, Encoder] = {}


def _pack(ids: bytes, block_ids: int) -> list[bytes]:
    """Four compressed byte planes for each block, block after block."""
    squeeze = zstandard.ZstdCompressor(level=3).compress
    cells = np.frombuffer(ids, np.uint8).reshape(-1, 4)
    return [squeeze(np.ascontiguousarray(cells[i:i + block_ids, plane]).tobytes())
            for i in range(0, len(cells), block_ids) for plane in range(4)]


def unpack(planes: list[bytes]) -> np.ndarray:
    """The ids of one row, from its planes."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(expand(p), np.uint8) for p in planes[i:i + 4]], axis=1)
              for i in range(0, len(planes), 4)]
    return np.concatenate(blocks).reshape(-1).view("<u4") if blocks else np.empty(0, "<u4")


def _write_chunks(batches: Iterator[pa.RecordBatch], model, end_id: int, block_ids: int, chunk_ids: int) -> Iterator[pa.RecordBatch]:
    key = (hash(model.value), end_id)
    encode = _encoders.get(key) or _encoders.setdefault(key, Encoder(model.value, end_id))
    part, chunk = TaskContext.get().partitionId(), 0
    docs, sizes, ids = [], [], bytearray()

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([part], pa.int32()), pa.array([chunk], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                                pa.array([sizes], pa.list_(pa.int64())), pa.array([_pack(bytes(ids), block_ids)], pa.list_(pa.binary()))],
                               ["part", "chunk", "doc_ids", "n_tokens", "planes"])

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = encode(text.as_py() or "")
            docs.append(doc_id)
            sizes.append(len(own) // 4)
            ids += own
            if len(ids) >= 4 * chunk_ids:
                yield row()
                chunk += 1
                docs, sizes, ids = [], [], bytearray()
    if docs:
        yield row()


def write_token_ids(docs: DataFrame, tokenizer_path: str, end_id: int, parts: int | None = None,
                    block_ids: int = BLOCK_IDS, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) and store the ids in ascending
    ``doc_id`` order, ``end_id`` after each document. A null text is empty;
    other columns are ignored. Returns the stored rows, read back lazily.

    ``parts`` is the number of ranges of ``doc_id`` that are written apart
    (default: the session's shuffle partitions).
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id"))
    write = partial(_write_chunks, model=model, end_id=end_id, block_ids=block_ids, chunk_ids=chunk_ids)
    return stage(ordered.mapInArrow(write, SCHEMA), "token-ids")


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, chunk, doc_ids, sizes, planes in zip(*(batch.column(i) for i in range(5))):
            ids, sizes = unpack(planes.as_py()), sizes.values.to_numpy()
            ends = np.cumsum(sizes)
            crcs = [zlib.crc32(ids[b - n:b]) for b, n in zip(ends.tolist(), sizes.tolist())]
            yield pa.record_batch([pa.array([part.as_py()] * len(sizes), pa.int32()), pa.array([chunk.as_py()] * len(sizes), pa.int32()),
                                   doc_ids.values, pa.array(ends - sizes), pa.array(sizes), pa.array(crcs, pa.int64())],
                                  ["part", "chunk", "doc_id", "offset", "n_tokens", "ids_crc32"])


def token_positions(stored: DataFrame) -> DataFrame:
    """Where each stored document lies and a checksum of its ids, all decoded
    from the stored rows: ``doc_id``, ``start`` (ids before it in the whole
    corpus), ``n_tokens``, ``ids_crc32``."""
    index = stored.select("part", "chunk", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = index.groupBy("part").agg(F.sum("n").alias("in_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (index.join(parts.select("part", F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("part_start")), "part")
              .select("part", "chunk", (F.col("part_start") + F.coalesce(F.sum("n").over(within), F.lit(0))).alias("chunk_start")))
    docs = stored.mapInArrow(_read_chunks, "part int, chunk int, doc_id long, offset long, n_tokens long, ids_crc32 long")
    return docs.join(starts, ["part", "chunk"]).select(
        "doc_id", (F.col("chunk_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def corpus_token_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of all documents and list where each one lies."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return token_positions(write_token_ids(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2))
