"""Hashes of word runs as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), 0)


def run_hashes(words: Column, length: int) -> Column:
    """Hash of every run of ``length`` words in the array ``words``; if it has
    fewer words, it is one run.

    Hashes of shorter runs are combined pairwise, so a run of five takes three
    steps: one word, two, four, then two overlapping fours.
    """
    def longer(hashes: Column, span: int) -> Column:
        if span == length:
            return F.slice(hashes, 1, F.greatest(F.size(hashes) - length + 1, F.lit(1)))
        step = min(span, length - span)
        return computed_once(F.transform(hashes, lambda x, i: F.xxhash64(x, F.get(hashes, i + step))), lambda h: longer(h, span + step))

    return computed_once(F.transform(words, lambda w: F.xxhash64(w)), lambda h: longer(h, 1))
