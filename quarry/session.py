"""Session set-up and shared storage locations.

Jobs never hard-code where they keep state. Lineage cuts and resumable progress go to the
shared folder the cluster names in ``spark.checkpoint.dir``; stored result tables go to the
``quarry.output.dir`` setting, which defaults to a folder beside the checkpoints.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from quarry import __version__

OUTPUT_DIR_KEY = "quarry.output.dir"


def build_session(app_name: str = "quarry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    """Create or fetch a session with the settings every job relies on.

    ``driver_memory`` matters in local mode, where every task runs inside the driver JVM; it
    only takes effect when this call starts the JVM.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


CHECKPOINT_DIR_KEY = "quarry.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Taken from ``spark.checkpoint.dir`` or the directory set on the Spark context. Only when
    neither is set and the session runs in local mode, as in tests, a fresh scratch folder is
    created (and remembered in ``quarry.checkpoint.dir``). On a cluster an unset directory is an
    error: progress kept on one machine's disk would not survive the loss of that machine.
    """
    for key in (CHECKPOINT_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    path = tempfile.mkdtemp(prefix="quarry-ckpt-")
    spark.conf.set(CHECKPOINT_DIR_KEY, path)
    return path


def output_dir(spark: SparkSession) -> str:
    """Root folder for stored result tables and streaming checkpoints."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    path = f"{checkpoint_dir(spark)}/quarry-output"
    spark.conf.set(OUTPUT_DIR_KEY, path)
    return path


def state_key(*parts: object) -> str:
    """A short stable folder name for a job's state, derived from its inputs and settings.

    The library version is part of the key, so progress stored by another version, whose
    layout may differ, is never resumed.
    """
    text = "|".join(str(p) for p in (__version__, *parts))
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def use_fresh_state(spark: SparkSession, label: str) -> str:
    """Point this session's resumable state at a new sub-folder of the checkpoint folder.

    For runs that must start from scratch, such as tests and timings: the folder lies inside
    the configured ``spark.checkpoint.dir`` (or a local scratch folder when none is set).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        path = f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
    else:
        path = tempfile.mkdtemp(prefix=f"{label}-")
    spark.conf.set(CHECKPOINT_DIR_KEY, path)
    spark.conf.set(OUTPUT_DIR_KEY, f"{path}/quarry-output")
    return path
