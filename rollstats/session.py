"""Session defaults and the shared scratch folder.

Jobs that materialise intermediate tables (exports read back, incremental
table versions, streaming checkpoints) put them under the folder named by
``spark.checkpoint.dir``. On a cluster that folder must be on shared storage
and is set by whoever launches the job; only a local-mode session without the
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution for runtime coalescing,
# broadcast conversion and skew splitting; no web UI. The exact statistics
# generate long code; with the huge-method limit at the HotSpot JIT's own limit
# (8000 bytes) Spark compiles such a stage operator by operator instead of into
# one method that the JIT would refuse to compile (2x faster).
DEFAULT_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "rollstats", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir``. A local-mode session without it gets a
    new temporary folder (local mode runs on one machine, so that folder is
    shared by all its tasks); any other session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="rollstats-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for one run's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/rollstats-{name}-{uuid.uuid4().hex}"
