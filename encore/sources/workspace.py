"""Shared working folders for checkpoints, stream state and stored results.

Every folder lives under the cluster's shared checkpoint folder
(`spark.checkpoint.dir`), never on one machine's local disk, so a lost
executor or a restarted driver finds its state again.
"""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.encore.store"
#: Drops the shuffle files of a query once it has ended.
_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster it must be set. In local mode, where one machine runs
    everything, a fresh temporary folder is used when it is unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="encore-local-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `SparkContext` checkpoints at the shared folder, so `checkpoint()` works."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/encore/{label}-{uuid.uuid4().hex}"


def default_store_root(spark: SparkSession) -> str:
    """Root of the result store: `spark.encore.store` if set, else a folder in the shared folder."""
    root = spark.conf.get(STORE_CONF, None)
    return root.rstrip("/") if root else f"{shared_dir(spark)}/encore/store"


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Compute a frame once, store it as Parquet in a new shared folder, and read it back.

    Like `checkpoint()` this cuts the lineage, so later steps and lost
    executors never recompute the plan; unlike an eager reliable checkpoint
    it computes the plan only once, and later reads prune columns. The shuffle
    files behind the stored rows are dropped at once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(_CLEANUP_CONF, None)
    spark.conf.set(_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP_CONF)
        else:
            spark.conf.set(_CLEANUP_CONF, before)
    stored = spark.read.parquet(path)
    _folders[stored] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Remove the files of a frame that `materialize` returned, once nothing reads it any more."""
    path = stored.sparkSession._jvm.org.apache.hadoop.fs.Path(_folders.pop(stored))
    path.getFileSystem(stored.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
