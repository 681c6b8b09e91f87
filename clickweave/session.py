"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "clickweave", extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect: UTC, AQE and no UI."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by spark.checkpoint.dir.

    On a cluster this must be set (HDFS, object store, shared mount). Only a
    local-mode session without it gets a fresh temporary folder, since there
    the machine-local disk is the shared disk.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        path = tempfile.mkdtemp(prefix="clickweave-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path


def new_work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run, in the
    same file system (the path keeps its scheme)."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def read_table(spark: SparkSession, data_dir: str, name: str):
    """One Parquet table of a data folder, such as click_events."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def cut_lineage(df, name: str = "stage"):
    """Writes df as Parquet to a new folder under the shared folder and
    continues from those files.

    Used where one expensive input feeds several branches of a plan: the
    input is computed once, and a lost executor recomputes from the written
    files rather than from the source.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def spread_to_cluster(df):
    """df spread over at least the cluster's default parallelism.

    A table stored in a few large row groups scans in a few tasks; before a
    CPU-heavy step (such as parsing payloads) such an input is spread
    round-robin over all cores. An input that already has enough scan splits,
    as any large table does, is left as it is, with no shuffle.
    """
    wanted = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df
