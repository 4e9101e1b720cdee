"""Near-duplicate embedding vectors.

Two vectors of length 1 with cosine ``c`` are ``2 - 2c`` apart, squared. Split
into blocks of a few dimensions, they are within a block's share of that in at
least one block. So every block is a low-dimensional range join: a grid of cells
that a vector enters where it lies, and where its range reaches. A random
rotation first spreads the differences evenly over the blocks.

Only a block's own coordinates travel to its cells. The whole vectors follow to
those cells in which a block found them within reach of another, and are compared
there.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.blocks import block_pairs, spanning_links, whole_groups
from quarry.llm.components import components
from quarry.session import stage

BLOCK_DIMS = 8
GRID_DIMS = 4
CELL = 2.4
ROWS_AT_ONCE = 500
SLACK = 1e-9
SINGLE_PRECISION_SLACK = 1e-6
CELL_KEYS = ["label", "dims", "block", "cell"]


@lru_cache
def _rotation(dims: int) -> np.ndarray:
    """A fixed random rotation; columns of zeros fill up the last block."""
    turned = np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, dims)))[0]
    return np.hstack([turned, np.zeros((dims, -dims % BLOCK_DIMS))])


def _turned(unit: np.ndarray) -> np.ndarray:
    """Unit vectors rotated, as (vector, block, dimension)."""
    return (unit @ _rotation(unit.shape[1])).reshape(len(unit), -1, BLOCK_DIMS)


def _unit(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, scaled to 1. Very large and small ones are brought near 1 first."""
    rows = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _reach(dims: int, min_cosine: float) -> float:
    """A block's share of the squared distance."""
    return (2 - 2 * min_cosine) / -(-dims // BLOCK_DIMS) + SLACK


def _cell_batches(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Rows of a vector: one for the cell it lies in, in each block, and one
    for each later cell within reach."""
    steps = np.array([s for s in product((-1, 0, 1), repeat=GRID_DIMS) if s >= (0,) * GRID_DIMS])
    for batch in batches:
        lengths = batch.column(2).value_lengths().to_numpy()
        for dims in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == dims)
            for start in range(0, len(own), ROWS_AT_ONCE):
                part = batch.take(pa.array(own[start:start + ROWS_AT_ONCE]))
                turned, reach = _turned(_unit(part.column(2))), _reach(dims, min_cosine)
                side, gridded = CELL * np.sqrt(reach), turned[:, :, :GRID_DIMS]
                cells = np.floor(gridded / side)
                offset = gridded - cells * side
                costs = np.stack([offset ** 2, np.zeros_like(offset), (side - offset) ** 2])
                near = np.stack([sum(costs[step + 1, :, :, d] for d, step in enumerate(s)) <= reach for s in steps], axis=2)
                row, block, step = np.nonzero(near)
                at = (cells[row, block] + steps[step]).astype("<i4")
                yield pa.record_batch([part.column(1).take(pa.array(row)), pa.array(np.full(len(row), dims, np.int32)),
                                       pa.array(block.astype(np.int32)), pa.array([c.tobytes() for c in at], pa.binary()),
                                       part.column(0).take(pa.array(row)), pa.array(step > 0),
                                       pa.array([c.tobytes() for c in turned[row, block].astype("<f4")], pa.binary())],
                                      [*CELL_KEYS, "node", "visits", "place"])


def _new_pairs(visits: np.ndarray, high: np.ndarray, halves: bool) -> np.ndarray:
    """Which rows of a group meet here and nowhere else: not two visitors of
    the cell, and only rows of different halves where the group has ``halves``."""
    new = ~(visits[:, None] & visits)
    if halves:
        new &= high[:, None] != high
    np.fill_diagonal(new, False)
    return new


def _near_batches(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """The rows that are within reach of another in their group, by the block's coordinates."""
    for rows, starts in whole_groups(batches, [*CELL_KEYS, "first", "second"]):
        visits, high, dims, first, second = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("visits", "high", "dims", "first", "second"))
        places = np.frombuffer(b"".join(rows.column("place").to_pylist()), "<f4").reshape(-1, BLOCK_DIMS)
        kept = np.zeros(len(visits), bool)
        for a, b in zip(starts, starts[1:]):
            if b - a == 1 or visits[a:b].all():
                continue
            own = places[a:b]
            squares = (own ** 2).sum(axis=1)
            near = squares[:, None] + squares - 2 * (own @ own.T) <= _reach(int(dims[a]), min_cosine) + SINGLE_PRECISION_SLACK
            kept[a:b] = (near & _new_pairs(visits[a:b], high[a:b], first[a] != second[a])).any(axis=1)
        yield rows.filter(pa.array(kept)).drop_columns("place")


def _link_batches(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """For each vector its number of links within each group, and links enough
    to connect them. A pair counts in the first block of dimensions that brings
    it within reach, and nowhere else."""
    for rows, starts in whole_groups(batches, [*CELL_KEYS, "first", "second"]):
        found: list[tuple[int, int, int]] = []
        nodes, visits, high, copies, blocks, first, second = (
            rows.column(c).to_numpy(zero_copy_only=False) for c in ("node", "visits", "high", "copies", "block", "first", "second"))
        for start, end in zip(starts, starts[1:]):
            unit, node = _unit(rows.column("embedding").slice(start, end - start)), nodes[start:end]
            close = (unit @ unit.T >= min_cosine) & _new_pairs(visits[start:end], high[start:end], first[start] != second[start])
            a, b = np.nonzero(np.triu(close))
            if not len(a):
                continue
            turned, reach, counts = _turned(unit), _reach(unit.shape[1], min_cosine), np.zeros(len(a), bool)
            for i in range(0, len(a), 10_000):
                apart = ((turned[a[i:i + 10_000]] - turned[b[i:i + 10_000]]) ** 2).sum(axis=2)
                counts[i:i + 10_000] = (apart <= reach).argmax(axis=1) == blocks[start]
            close[:] = False
            close[a[counts], b[counts]] = close[b[counts], a[counts]] = True
            links = close @ copies[start:end]
            found += [(node[i], node[i], links[i]) for i in np.flatnonzero(links)]
            found += [(node[i], node[j], 0) for i, j in spanning_links(len(node), lambda i, others, close=close: close[i, others])]
        a, b, n = np.array(found, np.int64).reshape(-1, 3).T
        yield pa.record_batch([pa.array(a), pa.array(b), pa.array(n)], ["a", "b", "links"])


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98) -> DataFrame:
    """Group the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) by
    links between vectors of one label with cosine ``min_cosine`` or more.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (smallest ``vec_id`` reachable). Equal vectors are
    compared as one. Null, empty and all-zero vectors, those with a null or
    non-finite component, and those without a label have no links; vectors of
    different lengths don't match. Repeated rows stay repeated and link with
    each other, an empty table gives an empty result, and other columns are
    ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    vectors = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>"))
    same = ["label", "embedding"]
    distinct = stage(vectors.where(usable).groupBy(*same).agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")), "vectors")
    cells = (distinct.select("node", F.col("label").cast("string"), "embedding")
             .mapInArrow(partial(_cell_batches, min_cosine=min_cosine),
                         "label string, dims int, block int, cell binary, node long, visits boolean, place binary"))
    groups = [*CELL_KEYS, "first", "second"]
    near = block_pairs(cells, CELL_KEYS, F.xxhash64("node")).mapInArrow(
        partial(_near_batches, min_cosine=min_cosine),
        "label string, dims int, block int, cell binary, node long, visits boolean, first int, second int, high boolean")
    whole = (stage(near, "near-vectors").join(distinct.select("node", "embedding", "copies"), "node")
             .repartition(*groups).sortWithinPartitions(*groups))
    found = stage(whole.mapInArrow(partial(_link_batches, min_cosine=min_cosine), "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    nodes = (distinct.join(counts, "node", "left").join(components(found.select("a", "b")), "node", "left")
             .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    return vectors.join(nodes, same, "left").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"),
                                                    F.coalesce("component", "vec_id").alias("component_id"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding; the smallest of each is kept."""
    found = near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine=0.98)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
