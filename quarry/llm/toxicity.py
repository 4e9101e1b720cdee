"""Toxicity of documents, from the most similar labelled examples.

Documents and examples are TF-IDF vectors of length 1 over all their words. A
document's score is the vote of its nearest examples by cosine, weighted by
similarity and by how many labelled documents each example stands for. How rare
a word is, is judged by half of the examples that aren't toxic: insults are rare
there. The few words that matter stand among hundreds, so rarity is raised by a
power.

The examples form an inverted index. Rarer words list the examples that hold
them, and are summed up first. The commonest words, which most examples hold and
which weigh little, have a table with the largest weight in each block of
examples. These bound what they can add, and are looked up only for examples
that can still be among the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import slices, word_hashes
from quarry.session import discard, stage

BLOCK = 64
# More of them shorten the lists of examples, but loosen the bounds.
COMMON_WORDS = 256
RARITY_POWER = 4
# Keeps the score of a text unlike all examples at the share of toxic labels.
PRIOR_VOTES = 0.01


def word_counts(texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each text holds each of its words: text, hash of the word, count."""
    found, first = [], 0
    # About a megabyte at a time, as hashing takes many times the room of the text.
    for part in slices([pa.record_batch([texts], ["text"])], 0):
        hashes, _, _, before = word_hashes(part.column(0), letters_only=True)
        rows = np.repeat(np.arange(len(part)), np.diff(before))
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])]) if len(rows) else np.arange(0)
        found.append((rows[new] + first, hashes[new], np.diff(np.r_[new, len(rows)])))
        first += len(part)
    return tuple(map(np.concatenate, zip(*found))) if found else (np.arange(0), np.arange(0, dtype=np.uint64), np.arange(0))


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _places(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Where each value stands in the sorted array ``known``; its length if nowhere."""
    at = np.searchsorted(known, values)
    return np.where(np.append(known, 0)[at] == values, at, len(known))


class ExampleIndex:
    """Nearest labelled examples of a text, exactly."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, texts: pa.BinaryArray, ordinary: np.ndarray, block: int = BLOCK):
        """The examples marked as ``ordinary`` say how rare each word is."""
        rows, hashes, times = word_counts(texts)
        self.common, held = np.unique(hashes[ordinary[rows]], return_counts=True)
        self.rarity = np.append((1 - np.log(held + 1) / np.log(ordinary.sum() + 2)) ** RARITY_POWER, 1)
        self.words, word = np.unique(hashes, return_inverse=True)
        weights = self._unit(rows, hashes, times, len(ids))

        # Examples with the same weightiest word lie together, which keeps the bounds of blocks low.
        heaviest = np.zeros(len(ids), np.int64)
        by_weight = np.lexsort((weights, rows))
        heaviest[rows[by_weight]] = word[by_weight]
        order = np.lexsort((ids, heaviest))
        self.ids, self.toxic = ids[order], toxic[order]
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))

        # The commonest words have a table of weights, the others lists of the examples that hold them.
        held = np.bincount(word, minlength=len(self.words))
        common = np.argsort(-held, kind="stable")[:COMMON_WORDS]
        self.column = np.full(len(self.words), -1)
        self.column[common] = np.arange(len(common))
        self.block, blocks = block, -(-len(ids) // block)
        self.table = np.zeros((blocks * block, len(common)))
        listed = self.column[word] < 0
        self.table[place[rows[~listed]], self.column[word[~listed]]] = weights[~listed]
        self.largest = self.table.reshape(blocks, block, len(common)).max(axis=1).T.copy()
        by_word = np.flatnonzero(listed)[np.lexsort((place[rows[listed]], word[listed]))]
        self.example, self.weight = place[rows][by_word], weights[by_word]
        self.word_starts = np.searchsorted(word[by_word], np.arange(len(self.words) + 1))

    def _unit(self, rows: np.ndarray, hashes: np.ndarray, times: np.ndarray, count: int) -> np.ndarray:
        """TF-IDF weights, scaled so that each of ``count`` rows has length 1."""
        weights = (1 + np.log(times)) * self.rarity[_places(self.common, hashes)]
        return weights / np.sqrt(np.bincount(rows, weights ** 2, minlength=count))[rows]

    def vectors(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text that examples hold: number of the first for each
        text (and the total), word, weight. Other words count in the length."""
        rows, hashes, times = word_counts(texts)
        weights, at = self._unit(rows, hashes, times, len(texts)), _places(self.words, hashes)
        known = at < len(self.words)
        return np.searchsorted(rows[known], np.arange(len(texts) + 1)), at[known], weights[known]

    def nearest(self, words: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` nearest examples of one vector that share a word with
        it, and their cosines, nearest first; of equally near ones those with
        the smallest place in the index."""
        starts, ends = self.word_starts[words], self.word_starts[words + 1]
        held = _ranges(starts, ends)
        similar = np.bincount(self.example[held], np.repeat(weights, ends - starts) * self.weight[held], minlength=len(self.table))
        columns = self.column[words]
        columns, weights = columns[columns >= 0], weights[columns >= 0]
        # What common words add to any example of a block is bounded by their largest weights there.
        reach = (similar.reshape(-1, self.block) + (weights @ self.largest[columns])[:, None]).ravel()
        least = np.partition(similar, -count)[-count] if len(similar) > count else 0
        near = np.flatnonzero((reach > 0) & (reach >= least - 1e-9))
        similar = similar[near] + (self.table[near[:, None], columns] * weights).sum(axis=1)
        found = np.flatnonzero(similar > 0)
        found = found[np.argsort(-similar[found], kind="stable")][:count]
        return near[found], similar[found]


class ToxicityModel:
    """Labelled examples that vote on texts. ``stands_for`` says how many
    labelled documents an example of each kind (0 and 1) represents.

    The toxic share of the votes is turned into a probability by a logistic
    curve, fitted to the shares that the examples get from one another. Those
    that judge the rarity of words stay out of the fit, as their own words count
    as less rare than those of other texts.
    """

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, texts: pa.BinaryArray, ordinary: np.ndarray, stands_for: np.ndarray,
                 neighbours: int):
        index = ExampleIndex(ids, toxic, texts, ordinary)
        self.index, self.neighbours = index, neighbours
        self.votes = stands_for[index.toxic]
        self.prior = float(self.votes @ index.toxic / self.votes.sum()) if len(ids) else 0.0
        self.slope, self.shift = 1.0, 0.0
        if 0 < self.prior < 1:
            place = np.empty(len(ids), np.int64)
            place[np.argsort(ids, kind="stable")] = np.argsort(index.ids, kind="stable")
            shares = np.array([share for share, _ in self._shares(texts, place)])
            self._fit(shares[~ordinary], toxic[~ordinary], self.votes[place][~ordinary])

    def _shares(self, texts: pa.BinaryArray, itself: np.ndarray | None = None) -> Iterator[tuple[float, np.ndarray]]:
        """Toxic share of the votes on each text, and its nearest examples."""
        starts, words, weights = self.index.vectors(texts)
        for row, (start, end) in enumerate(zip(starts, starts[1:])):
            if start == end:
                yield self.prior, np.arange(0)
                continue
            found, similar = self.index.nearest(words[start:end], weights[start:end], self.neighbours + (itself is not None))
            if itself is not None:
                similar = np.where(found == itself[row], 0, similar)
            votes = similar * self.votes[found]
            yield (votes @ self.index.toxic[found] + PRIOR_VOTES * self.prior) / (votes.sum() + PRIOR_VOTES), found

    def _fit(self, shares: np.ndarray, toxic: np.ndarray, votes: np.ndarray) -> None:
        """Newton's method; a slope of 1 and no shift are worth one example."""
        x, line = np.c_[_odds(shares), np.ones(len(shares))], np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
            step = np.linalg.solve((x * (votes * p * (1 - p))[:, None]).T @ x + np.eye(2), x.T @ (votes * (toxic - p)) - (line - [1, 0]))
            line = line + np.clip(step, -1, 1)
        self.slope, self.shift = line

    def scores(self, texts: pa.BinaryArray) -> tuple[np.ndarray, list[list[int]]]:
        """Probability that each text is toxic, and its three nearest examples."""
        shares, found = zip(*self._shares(texts))
        shares, empty = np.array(shares), np.array([not len(f) for f in found])
        fitted = 1 / (1 + np.exp(-np.clip(self.slope * _odds(shares) + self.shift, -30, 30)))
        return np.where(empty | (self.prior in (0, 1)), shares, fitted), [self.index.ids[f[:3]].tolist() for f in found]


def _odds(shares: np.ndarray) -> np.ndarray:
    """Logarithm of the odds, of shares kept a little off 0 and 1."""
    shares = np.clip(shares, 0.001, 0.999)
    return np.log(shares / (1 - shares))


def _score_batches(batches: Iterator[pa.RecordBatch], fitted) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, 1):
        scores, evidence = fitted.value.scores(part.column(1))
        yield pa.record_batch([part.column(0), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                              ["doc_id", "score", "evidence"])


def toxicity_scores(docs: DataFrame, labelled: DataFrame, max_examples: int = 4000, max_example_bytes: int = 1 << 14,
                    neighbours: int | None = None) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) from 0 to 1.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1) of documents to learn from,
    and their ``doc_id`` as evidence; rows with a null label are left out. At
    most ``max_examples`` of them are kept as examples, half of them toxic,
    and half as many more to judge the rarity of words, which vote too. They are
    chosen by a hash, and those of more than ``max_example_bytes`` left out, so
    the index that tasks hold is bounded. Each votes for as many as it stands for. The number
    of ``neighbours`` is by default the root of the number of examples.

    Returns ``doc_id``, ``score`` and ``evidence`` (the nearest examples), a row
    for each row of ``docs``. Texts may have any length. Null and empty texts,
    and those that share no word with an example, get the share of toxic labels,
    or 0 without any labels. Other columns are ignored.
    """
    spark = docs.sparkSession
    labelled = labelled.where("toxic is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
    order = F.xxhash64("doc_id")
    role = F.when(F.col("toxic") == 1, "toxic").when(F.pmod(order, F.lit(2)) == 0, "clean").otherwise("ordinary").alias("role")
    # Examples are chosen by number alone; only theirs are the texts that move.
    marked = stage(labelled.select("doc_id", "toxic", role), "toxicity-labels")
    sizes = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    sides = [marked.where(F.col("role") == side).orderBy(order, "doc_id").limit(max_examples // 2) for side in ("toxic", "clean", "ordinary")]
    chosen = stage(sides[0].union(sides[1]).union(sides[2]).select("doc_id"), "toxicity-choice")
    # Nothing is computed before this join, so it can take place where the texts are read.
    known = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", role, F.col("text").cast("binary"))
             .where(F.coalesce(F.octet_length("text"), F.lit(0)) <= max_example_bytes).toArrow().sort_by("doc_id"))
    discard(marked)
    discard(chosen)
    ids, toxic, ordinary = known["doc_id"].to_numpy(), *(pc.equal(known["role"], r).to_numpy() for r in ("toxic", "ordinary"))
    stands_for = np.array([sizes.get(side, 0) / max(1, (toxic == side).sum()) for side in (0, 1)])
    texts = pa.concat_arrays(known["text"].chunks or [pa.array([], pa.binary())])
    model = ToxicityModel(ids, toxic.astype(int), texts, ordinary, stands_for, neighbours or max(1, round(len(ids) ** 0.5)))
    score = partial(_score_batches, fitted=spark.sparkContext.broadcast(model))
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(score, "doc_id long, score double, evidence array<long>"))


def _held_out() -> F.Column:
    """One document in five, by a checksum of its number."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def learned_from(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled documents that aren't held out for testing."""
    return docs.select("doc_id", "text").join(labels.where(~_held_out()).select("doc_id", "toxic"), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. One labelled document in five is held out."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    scores = toxicity_scores(docs, learned_from(docs, labels))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
