"""Reproducible Bernoulli sampling, stratified by a column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPAN = 1 << 53


def uniform_hash(seed: int, cols: Sequence[str]) -> Column:
    """A pseudo-random number in [0, 1) fixed by the seed and the row's key.

    Unlike ``rand``, it does not depend on partitioning or row order, so the
    same seed and input always keep the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(_SPAN)).cast("double") / float(_SPAN)


def stratified_sample(df: DataFrame, stratum: str, fractions: Mapping[str, float] | float,
                      seed: int, key: Sequence[str]) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` is one probability for every stratum or a mapping per
    stratum value (strata not in the mapping are not sampled). ``key`` names
    columns that identify a row.
    """
    if isinstance(fractions, Mapping):
        chain = None
        for value, p in fractions.items():
            cond = F.col(stratum) == F.lit(value)
            chain = F.when(cond, F.lit(float(p))) if chain is None else chain.when(cond, F.lit(float(p)))
        prob = chain.otherwise(F.lit(0.0)) if chain is not None else F.lit(0.0)
    else:
        prob = F.lit(float(fractions))
    return df.where(uniform_hash(seed, key) < prob)
