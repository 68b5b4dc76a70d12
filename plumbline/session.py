"""Session settings and shared storage locations.

Jobs that write tables or keep streaming state need a folder every executor
can reach. They take it from the session: ``spark.checkpoint.dir`` (the
cluster's shared checkpoint folder) and, for written tables,
``spark.plumbline.outputDir`` when set, else a folder under the checkpoint
folder (``spark.plumbline.stateDir`` likewise for streaming state). Only a single-machine (``local``) session without a configured
folder gets a temporary one of its own.
"""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.plumbline.outputDir"
STATE_DIR_CONF = "spark.plumbline.stateDir"
# Version of the on-disk layout of job outputs and streaming state; a new
# layout never reads folders written by an older one.
LAYOUT = "layout-3"

# Settings the audit relies on: adaptive execution (runtime coalescing and
# skew-join splitting), and UTC so that timestamp text never shifts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app: str = "plumbline", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings; on a cluster, pass no master."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(extra or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must be configured. A single-machine session (``local``
    master) without one gets a fresh folder of its own, since there every
    task shares the local disk. The SparkContext is pointed at the folder
    too, so ``DataFrame.checkpoint`` writes there.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir (a folder every executor can reach)"
            )
        d = tempfile.mkdtemp(prefix="plumbline-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(str(d))
    return str(d)


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    return d if d else os.path.join(checkpoint_root(spark), "plumbline-output")


def state_root(spark: SparkSession) -> str:
    """Folder for streaming checkpoints."""
    d = spark.conf.get(STATE_DIR_CONF, None)
    return d if d else os.path.join(checkpoint_root(spark), "plumbline-state")


def input_tag(path: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    base = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(os.path.normpath(path))) or "input"
    digest = hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def job_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """Output folder of one job over one input folder."""
    return os.path.join(output_root(spark), LAYOUT, input_tag(source_root), job)


def state_dir(spark: SparkSession, job: str, source_root: str) -> str:
    """Streaming checkpoint folder of one job over one input folder."""
    return os.path.join(state_root(spark), LAYOUT, input_tag(source_root), job)
