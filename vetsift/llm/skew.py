"""Joins that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are spread over.
PARTS = 16


def join_spread(many: DataFrame, few: DataFrame, keys: list[str], spread_by: Column, how: str = "left") -> DataFrame:
    """``many`` joined with ``few``, which has one narrow row a key. ``few`` is repeated for every part, so the rows of
    a hot key (or those whose key is null) go to ``PARTS`` tasks, by the hash of ``spread_by``."""
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS)).cast("int")
    repeated = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return many.withColumn("_part", part).join(repeated, [*keys, "_part"], how).drop("_part")
