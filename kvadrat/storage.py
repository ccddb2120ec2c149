"""Stored intermediate tables in the shared work folder.

A derived table that several jobs reuse (the parsed pages above all) is
written once under a name derived from its inputs and read back afterwards.
Reading a written table also cuts the lineage, so a lost executor never
forces a re-parse of the whole crawl.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from .session import new_run_path, work_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def source_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash of the names, sizes and modification times of the input files."""
    h = hashlib.sha256()
    for path in paths:
        fs, jpath = _fs(spark, path)
        h.update(path.encode())
        if not fs.exists(jpath):
            h.update(b"missing")
            continue
        it = fs.listFiles(jpath, True)
        entries = []
        while it.hasNext():
            st = it.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    return h.hexdigest()[:20]


@functools.lru_cache(maxsize=1)
def code_version() -> str:
    """Hash of this package's source, so a changed job never reads tables
    stored by an older version of itself."""
    h = hashlib.sha256()
    root = Path(__file__).resolve().parent
    for path in sorted(root.rglob("*")):
        if path.suffix in (".py", ".sql"):
            h.update(str(path.relative_to(root)).encode())
            h.update(path.read_bytes())
    return h.hexdigest()[:12]


def stored(spark: SparkSession, name: str, key: str, build) -> DataFrame:
    """Read table ``name/key`` from the work folder, building it if absent.

    The key is combined with the package's code version.  Every build writes a
    folder of its own and readers take a finished one, so sessions that build
    the same table at once never touch each other's files.
    """
    folder = work_path(spark, "tables", name, f"{key}-{code_version()}")
    if path := _finished_build(spark, folder):
        return spark.read.parquet(path)
    path = f"{folder}/{uuid.uuid4().hex}"
    build().write.parquet(path)
    return spark.read.parquet(path)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the work area and read it back.

    Unlike a checkpoint, the table keeps no partitioning, so Spark deals it out
    anew for a join and can split a key that holds very many rows.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _finished_build(spark: SparkSession, folder: str) -> str | None:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return None
    builds = sorted(st.getPath().toString() for st in fs.listStatus(jpath))
    return next((path for path in builds if exists(spark, f"{path}/_SUCCESS")), None)


class VersionedTable:
    """A table updated in place as numbered versions under one folder.

    Each update writes ``v=<n+1>`` next to the current version; readers take
    the highest version whose write completed.  Nothing is deleted, so an
    interrupted update leaves the previous version readable, and re-running
    an idempotent update simply produces an equal newer version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        fs, jpath = _fs(self.spark, self.path)
        if not fs.exists(jpath):
            return []
        out = []
        for st in fs.listStatus(jpath):
            name = st.getPath().getName()
            if name.startswith("v=") and name[2:].isdigit():
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, schema=None) -> DataFrame | None:
        v = self.current_version()
        if v is None:
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.path}/v={v}")

    def write_version(self, df: DataFrame, version: int | None = None) -> int:
        if version is None:
            current = self.current_version()
            version = 1 if current is None else current + 1
        df.write.mode("overwrite").parquet(f"{self.path}/v={version}")
        return version
