"""Session construction and shared storage locations.

Jobs that persist intermediate or final tables write under the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent
(local runs and tests) is a private temporary folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "ledgerlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with settings suited to these jobs.

    Adaptive execution re-plans joins and coalesces partitions at run time and
    splits skewed shuffle partitions; streaming state is kept in RocksDB;
    the session time zone is pinned to UTC
    so timestamp_ntz arithmetic is independent of the host.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Streaming state (seen keys, running totals) lives in RocksDB on the
        # executors' disks rather than on the JVM heap, and is checkpointed
        # as changelogs.
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage and is used as
    is.  When nothing is configured (local mode, tests) a fresh temporary
    folder is created and registered so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ledgerlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for one job run."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}/{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system the cluster uses."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty if it is absent."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: written under a hidden name, then renamed.

    Fails if ``path`` already exists, so two writers cannot both commit it.
    """
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(jpath) or not fs.rename(tmp, jpath):
        fs.delete(tmp, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself earlier in the same run."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
