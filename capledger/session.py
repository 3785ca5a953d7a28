"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins from runtime
# sizes and splits skewed shuffle partitions (the placeholder player id and
# the busiest drafting team are both hot keys).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_WORK_DIR_KEY = "capledger.work.dir"

# Version of the results the jobs write. It is part of every job and stream
# folder name, so outputs and stream checkpoints written by a version whose
# results differ are never picked up again; raise it when results change.
RESULTS_VERSION = "5"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "capledger") -> SparkSession:
    """A local session with the recommended settings, for tests and timing."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells column names apart by letter case.

    It shares the running application; ``spark`` itself stays as it is.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def work_dir(spark: SparkSession) -> str:
    """Shared folder for written tables, job outputs and stream checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local session without that setting gets a fresh private folder; on a
    cluster the setting is required, since a machine-local folder would not
    survive the loss of the machine.
    """
    chosen = spark.conf.get(_WORK_DIR_KEY, None)
    if chosen:
        return chosen
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if not shared:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        shared = tempfile.mkdtemp(prefix="capledger-")
    spark.conf.set(_WORK_DIR_KEY, shared)
    return shared


def saved(rows: DataFrame) -> DataFrame:
    """``rows`` computed once and kept in the shared checkpoint folder, so lost executors lose nothing."""
    context = rows.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(rows.sparkSession))
    return rows.checkpoint()


def job_folder(spark: SparkSession, kind: str, job: str, root: str) -> str:
    """Folder of one job's outputs (or one stream's checkpoint), per input folder.

    ``<work dir>/<kind>/<job>-<tag>``, where the tag identifies the input
    folder and :data:`RESULTS_VERSION`, so a restart of the same job on the
    same inputs finds its earlier progress and nothing else does.
    """
    place = root if "://" in root else os.path.abspath(root)
    key = f"{place}|{RESULTS_VERSION}"
    tag = hashlib.sha1(key.encode()).hexdigest()[:12]
    return os.path.join(work_dir(spark), kind, f"{job}-{tag}")


def application_id(spark: SparkSession) -> str:
    """Identifier of the running application, for caches that live as long as it."""
    return spark.conf.get("spark.app.id", "application")
