"""Splitting documents into ranges of ascending ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where rows without an id stand: before all others.
NO_ID = -(2**63)


def place() -> Column:
    """A document's place in the order of ids."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def range_starts(documents: DataFrame, count: int) -> np.ndarray:
    """The first place of each of about ``count`` ranges with similar numbers of documents. Each start is
    the place of a document. Only ids are read, and ``count`` numbers come back."""
    shares = [i / count for i in range(1, count)] or [0.5]
    found = documents.select(place().alias("place")).agg(
        F.min("place").alias("least"), F.percentile_approx("place", shares, 100 * count).alias("cuts")
    ).first()
    return np.unique(np.array([found.least, *(found.cuts or [])], np.int64)) if found.least is not None else np.zeros(0, np.int64)


def range_number(starts: np.ndarray) -> Column:
    """The number of the range that a document's place falls into."""

    @F.pandas_udf("int")
    def number(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, places.to_numpy(np.int64), side="right") - 1, dtype="int32")

    return number(place())
