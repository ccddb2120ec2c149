"""Session helpers: local sessions for tests, the shared work folder, and
shipping this package to Python workers.

Jobs that write intermediate tables (parsed pages, streaming logs, exports)
put them under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir`` setting.  Only a local session without the
setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[int] = set()


def local_session(cores: int = 8, app: str = "kvadrat", conf: dict[str, str] | None = None) -> SparkSession:
    """A local session configured like the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("kvadrat.parse.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  A local session without that
    setting gets a new private folder; a cluster session must have it set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/")) if _is_spark_subdir(current) else current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="kvadrat-work-")
    sc.setCheckpointDir(configured)
    return configured


def _is_spark_subdir(path: str) -> bool:
    # setCheckpointDir appends a random per-application folder.
    base = os.path.basename(path.rstrip("/"))
    try:
        uuid.UUID(base)
        return True
    except ValueError:
        return False


def work_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(work_root(spark), *parts)


def new_run_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name for one run of a job (never reused)."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the shared folder (survives executor loss)."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ship_package(spark: SparkSession) -> None:
    """Make ``kvadrat`` importable on Python workers (once per context).

    Skipped when the application was submitted with the package in
    ``--py-files``; otherwise the package is zipped on the driver and added
    with ``addPyFile``, which distributes it like ``--py-files`` would.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    if "kvadrat" in sc.getConf().get("spark.submit.pyFiles", ""):
        _SHIPPED.add(key)
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="kvadrat-pkg-")
    archive = os.path.join(out_dir, "kvadrat.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)
