"""Where jobs keep their own outputs, checkpoints and tables.

Jobs that write (streams, sinks, exports) take explicit paths. When a caller gives
none, they use a fresh folder under the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for this purpose. A local session without that setting
gets a temporary folder set as its checkpoint directory; on a cluster it must be set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: With this, Spark deletes a query's shuffle files as soon as the query ends. Otherwise they
#: stay until the driver happens to collect garbage, and those of many steps add up.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a temporary folder only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext; the setting above is all there is.
        context = None
    if context is not None:
        root = root or context.getCheckpointDir()
        if not root and context.master.startswith("local"):
            root = tempfile.mkdtemp(prefix="airlens-")
            context.setCheckpointDir(root)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint directory."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint directory, resolving it first.

    The rows are computed once and written to the shared folder; later reads use the
    files, so a lost executor never forces recomputing the lineage before it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back. A lost executor then costs no more
    than the tasks it was running, and what was shuffled for ``df`` is deleted."""
    path, conf = fresh_dir(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)
