"""Session settings and the shared folders jobs write to.

Jobs never pick a machine-local temporary folder.  Output goes to the folder
named by the ``tidings.output.dir`` setting, else under the session's
warehouse folder; lineage is cut with ``DataFrame.checkpoint()`` into the
folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_KEY = "tidings.output.dir"

# Settings a job session should carry; all are standard Spark options.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tidings", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_scheme_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables when no folder is given."""
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return _strip_scheme_slash(configured)
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return _strip_scheme_slash(warehouse) + "/tidings"


def fresh_output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under :func:`output_root`."""
    return fresh_folder(output_root(spark), job)


def fresh_folder(parent: str, name: str) -> str:
    """Path of a new folder in ``parent``."""
    return f"{_strip_scheme_slash(parent)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, setting one only when the session has none.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting is
    used as is.  Only when it is unset (tests, a laptop) is a folder under the
    output root chosen.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    target = configured or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target
