"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs never rely on session settings for correctness; the settings here only
tune execution (adaptive execution, broadcast threshold, shuffle width).
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
import zipfile

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Broadcast threshold and timeout used by the deal datamart job (50 MiB, 600 s).
BROADCAST_THRESHOLD_BYTES = 52_428_800
BROADCAST_TIMEOUT_SECONDS = 600


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "ledgerloom") -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.autoBroadcastJoinThreshold", str(BROADCAST_THRESHOLD_BYTES))
        .config("spark.sql.broadcastTimeout", str(BROADCAST_TIMEOUT_SECONDS))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a
    local session without it gets a fresh folder under the system temp
    directory, which is then registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="ledgerloom-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder that all runs of ``job`` over one folder of tables share."""
    return f"{shared_dir(spark)}/{job}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """A Parquet table that earlier runs may have written; None if there is none yet. Any other error stays one."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def cut_lineage(df: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    A written table survives executor loss and keeps later plans short.
    """
    path = run_dir(spark, job)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED_FLAG = "ledgerloom.package.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (once per session).

    Jobs that run Python on executors (pandas UDFs, ``mapInPandas``,
    ``applyInPandas``) call this. It zips the package on the driver's machine;
    ``addPyFile`` then sends the archive to the executors, as ``--py-files`` would.
    """
    if spark.conf.get(_SHIPPED_FLAG, "false") == "true":
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="ledgerloom-")), "ledgerloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as packed:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    packed.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    spark.conf.set(_SHIPPED_FLAG, "true")
