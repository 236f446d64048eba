"""What the operators on conversations have in common."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_ids() -> tuple[Column, Column]:
    """Two numbers that stand for a turn's role and text; null and empty are alike. Together they have 124 bits, and they
    are positive, so that Spark and NumPy sort them alike, with 0 free for no turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashes = F.xxhash64(role, text), F.xxhash64(F.lit("second"), role, text)
    return tuple(F.shiftrightunsigned(h, 2) + 1 for h in hashes)
