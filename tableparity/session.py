"""Session helpers: where jobs may keep intermediate results, and a local session for tools and tests."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`).

    Jobs that cut lineage or keep work tables put them here, so that a lost executor never takes
    the only copy with it. There is no machine-local fallback: an unset setting is an error.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running this job")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one job's work tables."""
    return f"{checkpoint_root(spark)}/tableparity-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, name: str):
    """Write `df` as Parquet to a fresh folder under the checkpoint root and read it back.

    This cuts lineage in one job (a reliable checkpoint computes its input twice) and fixes any
    nondeterministic column, such as a partition id, for every later reader.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A `materialize` whose folders are removed at the end of the block.

    For copies as large as the data, which only the steps inside the block read.
    """
    made = []

    def keep(df: DataFrame, name: str) -> DataFrame:
        made.append(work_path(spark, name))
        df.write.parquet(made[-1])
        return spark.read.parquet(made[-1])

    try:
        yield keep
    finally:
        jvm = spark.sparkContext._jvm
        for path in map(jvm.org.apache.hadoop.fs.Path, made):
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def local_session(checkpoint_dir: str, cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session configured the way the library expects (UTC, no UI, AQE on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tableparity")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config(CHECKPOINT_KEY, checkpoint_dir)
        .getOrCreate()
    )
