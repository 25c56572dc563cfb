"""Shared-storage helpers: where jobs may write, and how lineage is cut.

Jobs write only below the folder the cluster names in ``spark.checkpoint.dir`` (or a
folder the caller passes). Intermediate results are cut from their lineage with a
reliable ``checkpoint()``, which survives the loss of the executors that computed them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables of a few narrow columns and up to so many rows take under 50 MB in every task.
BROADCAST_ROWS = 250_000
PART_ROWS = 20_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings.

    A session within one process shares every local folder, so it gets a temporary one if none
    is set. A cluster without the setting is an error.
    """
    sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if sc_dir.isDefined():
        return sc_dir.get()
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        spark.sparkContext.setCheckpointDir(conf_dir)
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="faqlens-"))
        return spark.sparkContext._jsc.sc().getCheckpointDir().get()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
    )


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{shared_dir(spark).rstrip('/')}/faqlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame, job: str, compression: str = "snappy", options: dict[str, str] | None = None) -> DataFrame:
    """Compute ``df`` once into a compressed table below the shared folder, and read it back."""
    path = new_work_dir(df.sparkSession, job)
    df.write.options(**options or {}).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """``materialize`` for a few narrow columns, with ``PART_ROWS`` rows in each part that is read back.

    A shuffle leaves as many parts as it has partitions, however few rows there are, and every
    later step would start a task for each.
    """
    table = materialize(df)
    return table.coalesce(table.count() // PART_ROWS + 1)


def sent_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A materialised table, marked for a broadcast join if it has at most so many rows."""
    return F.broadcast(table) if table.count() <= rows else table
