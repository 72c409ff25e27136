"""Spark session configuration and shared scratch directories."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from churnkeel.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SCOPE_PROPERTY = "churnkeel.scratch"

# The JVM is slow to JIT-compile large methods and skips those over 8,000 bytes. Above this limit Spark
# generates several smaller methods, which is two to three times faster on 50-column workloads.
CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": "2500"}

_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    **CODEGEN_CONF,
}

# Use RocksDB because streaming state that grows with the row count may not fit in the JVM heap.
STREAM_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "churnkeel", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resource settings come from ``spark-submit`` or ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONF, **(conf or {})})
        .getOrCreate()
    )


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply runtime options without overriding those already set on the session."""
    unset_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared by all executors and survive executor loss.

    Uses ``spark.checkpoint.dir`` or the SparkContext's checkpoint directory. If neither is set,
    only a local session falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="churnkeel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent = (
        spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
        or f"{get_checkpoint_dir(spark)}/churnkeel"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a temporary directory for this block's scratch paths and delete it on exit.

    DataFrames built inside the block cannot be read after it exits. Published outputs are not affected.
    """
    sc = spark.sparkContext
    previous_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    with files.temporary_folder(
        spark, f"{get_checkpoint_dir(spark)}/churnkeel"
    ) as scratch_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scratch_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, previous_dir)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism
