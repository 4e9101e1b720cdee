"""Subword pieces of documents and back, with a unigram language model.

The most likely segmentation of a text is found by Viterbi search over the
pieces that match at each place. White space is part of the pieces, as the
marker U+2581, and characters without a piece are spelled in bytes, so decoding
gives the text back.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_CHARS = 4_000_000


def unigram_model(path: str) -> bytes:
    """A SentencePiece model file as a unigram model.

    A file that already holds log probabilities is used as it is. In a file of
    byte-pair merges, pieces are listed by falling frequency; each then gets
    the log probability that Zipf's law gives its rank.
    """
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.trainer_spec.model_type != proto.TrainerSpec.UNIGRAM:
        model.trainer_spec.model_type = proto.TrainerSpec.UNIGRAM
        normal = [p for p in model.pieces if p.type == proto.ModelProto.SentencePiece.NORMAL]
        total = math.log(sum(1 / r for r in range(1, len(normal) + 1)))
        for rank, piece in enumerate(sorted(normal, key=lambda p: -p.score), 1):
            piece.score = -math.log(rank) - total
    return model.SerializeToString()


_processors: dict[int, object] = {}


def _encode_batches(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    from sentencepiece import SentencePieceProcessor

    key = hash(model.value)
    if key not in _processors:
        _processors[key] = SentencePieceProcessor(model_proto=model.value)
    processor = _processors[key]
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            texts, chars = [], 0
            while start + len(texts) < batch.num_rows and (not texts or chars < BATCH_CHARS):
                texts.append(batch.column(1)[start + len(texts)].as_py() or "")
                chars += len(texts[-1])
            ids = processor.encode(texts, num_threads=1)
            decoded = processor.decode(ids, num_threads=1)
            yield pa.record_batch([batch.column(0).slice(start, len(texts)), pa.array(ids, pa.list_(pa.int32())),
                                   pa.array([len(i) for i in ids], pa.int32()), pa.array([a == b for a, b in zip(texts, decoded)])],
                                  ["doc_id", "piece_ids", "n_pieces", "restored"])
            start += len(texts)


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text of ``docs`` and decode it again.

    Returns ``doc_id``, ``piece_ids``, ``n_pieces`` and ``restored``, whether
    the decoded text equals the original. It does unless the text itself holds
    the white-space marker, which decodes to a space. Null and empty texts have
    no pieces; repeated rows stay repeated and other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(unigram_model(model_path))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(partial(_encode_batches, model=model), "doc_id long, piece_ids array<int>, n_pieces int, restored boolean"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of every document, with the 32,000-piece vocabulary."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
