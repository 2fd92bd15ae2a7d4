"""Reliable materialization points for plans whose ids must not change.

Some operators tag rows with generated ids (``monotonically_increasing_id``)
that are only stable while the input is read the same way.  Checkpointing the
tagged rows writes them to the shared checkpoint folder, so a lost executor
recomputes from the written copy instead of re-deriving different ids.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Use the session's ``spark.checkpoint.dir``; fall back to a temp folder only in local mode.

    Under Spark Connect there is no client-side context; the server applies
    its own ``spark.checkpoint.dir``.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if sc.getCheckpointDir():
        return
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tabulon-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def new_folder(spark: SparkSession) -> str:
    """The path of a folder under the checkpoint folder that doesn't exist yet."""
    ensure_checkpoint_dir(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"


def written(df: DataFrame, output: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``output``, which must not exist yet, and return the written table.

    Without ``output`` it goes into a new folder under the checkpoint folder.
    """
    output = output or new_folder(df.sparkSession)
    df.write.mode("errorifexists").parquet(output)
    return df.sparkSession.read.schema(df.schema).parquet(output)
