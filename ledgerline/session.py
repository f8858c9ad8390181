"""Session helpers: defaults for local runs and the shared work folder.

Jobs never pick a machine-local folder on a cluster. Lineage cuts and written
outputs go under the folder named by ``spark.checkpoint.dir`` (or the checkpoint
directory already set on the SparkContext). Only a ``local[...]`` session that
has none gets a fresh temporary folder, which is the situation of tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "ledgerline.output.dir"


def local_session(app: str = "ledgerline", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts; set to a fresh local folder only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a folder shared by all executors"
            )
        conf = tempfile.mkdtemp(prefix="ledgerline-ckpt-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables unless given a path."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return checkpoint_dir(spark).rstrip("/") + "/ledgerline-output"


def fresh_output_path(spark: SparkSession, name: str) -> str:
    """A path that no earlier run used, for tables written with mode 'errorifexists'."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
