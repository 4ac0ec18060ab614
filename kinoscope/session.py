"""Session settings and the shared folder where jobs write their tables.

Jobs that must survive a lost executor or a restart write their results (or cut
lineage) under the shared folder the cluster names in ``spark.checkpoint.dir``.
That setting is only filled in here for a local session that lacks it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings that suit these jobs on any cluster size; partition counts are left to
# adaptive execution, which coalesces small shuffles and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "kinoscope", conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``master`` is only needed outside a cluster."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh folder of its own; on a cluster the setting is
    required, since a machine-local folder would not survive a lost executor."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="kinoscope-checkpoints-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of a job under the shared checkpoint folder.

    Pass the same ``run_id`` to resume or rerun a job in place (its writes are
    idempotent); by default every run gets a new folder."""
    return f"{checkpoint_root(spark)}/kinoscope/{job}/{run_id or uuid.uuid4().hex}"


def find_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the session's own process has it.

    A cluster whose machines do not share that folder gets the package by ``--py-files``."""
    home, known = str(Path(__file__).resolve().parents[1]), spark.sparkContext.environment
    if home not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(filter(None, [home, known.get("PYTHONPATH")]))
