"""Session-level helpers: the shared work folder and output locations.

Jobs that cut lineage (``DataFrame.checkpoint``) or write tables need a folder
that every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; we read it from the session.  Only a local-mode
session without that setting (tests, a laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of the session, setting Spark's checkpoint dir.

    Order: the SparkContext's checkpoint dir, then ``spark.checkpoint.dir``;
    only on a local master, a new temporary folder.  On a cluster without the
    setting this raises, since an executor-local folder would lose data.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors (e.g. on HDFS or S3)"
            )
        configured = tempfile.mkdtemp(prefix="trendspark-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder, for one job run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared work folder and read it back.

    Like ``cut_lineage``, but later reads load only the columns they use.  Column
    names must differ by more than case.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the files.

    A reliable checkpoint re-runs the plan to write it unless the rows are
    cached, so they are persisted for the duration of the write and released
    afterwards.  Later stages (and retries after a lost executor) read the
    written files instead of recomputing the plan.
    """
    shared_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    done = cached.checkpoint(eager=True)
    cached.unpersist()
    return done
