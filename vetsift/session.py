"""Session settings the jobs rely on, and where they keep durable intermediate state."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need.

    Embedded location objects may repeat a key; like the site's own JavaScript and Python's
    ``json`` module, the last value must win instead of the page being rejected.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and stream state: the session's checkpoint folder
    (``spark.checkpoint.dir``).

    A session that runs on one machine only (``local[...]``) gets a folder of its own when it names
    none. On a cluster a missing setting is an error, since executors share no local folder.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if folder:
        return folder
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="vetsift-checkpoints-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable ``checkpoint()``: later steps read the
    stored rows, and losing an executor costs none of them."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
