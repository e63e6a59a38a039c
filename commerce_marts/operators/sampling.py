"""Reproducible random sampling.

Spark's ``sample`` draws from a per-partition random stream, so the rows it
keeps depend on how rows are laid out in partitions, which changes from run
to run after a shuffle. Here each row is kept or dropped by a hash of its
key and the seed, so a row's fate depends only on its key: the same seed
gives the same sample on any cluster layout, and every row is kept
independently with the given probability. Applying one rate to every row is
a stratified sample with that rate in every stratum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESOLUTION = 1 << 30


def bernoulli_sample(df: DataFrame, key: str, rate: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``rate``, decided by ``hash(key, seed)``."""
    threshold = int(round(rate * _RESOLUTION))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(_RESOLUTION))
    return df.where(draw < threshold)
