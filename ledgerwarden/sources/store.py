"""Durable storage of job results.

Jobs that create random pseudonyms or ids must store them once and read the
stored copy back, so that a recomputed task, a lost executor or a restarted
job never sees different values. These helpers give every such write a
fresh folder, tell whether a folder was completely written (Spark's
``_SUCCESS`` marker), and record which folders make up each table of a
result set in a small manifest.

Paths go through the Hadoop file system of the session, so they may be local
folders in tests and shared storage (HDFS, object stores) on a cluster.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_tables"
#: A location of this form names the live and the archive database: ``databases:shop,shop_archive``.
DATABASES = "databases:"


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished and committed."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the running job wrote itself."""
    fs, hpath = _path(spark, path)
    if fs.exists(hpath) and not fs.delete(hpath, True):
        raise OSError(f"{path} could not be deleted")


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored intermediate results: ``spark.checkpoint.dir``.

    The cluster names it. Only a local session without one gets a fresh
    temporary folder, which is then also registered as its checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="ledgerwarden-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def attempt_name() -> str:
    """A sortable, unique folder name for one write attempt."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder path under the work root that no earlier run has used."""
    return f"{work_root(spark)}/ledgerwarden/{label}-{attempt_name()}"


def write_parquet_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to a path that must not exist yet."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back.

    Cuts the lineage, so a lost executor costs a re-read and never a second
    value for something random or numbered by partition.
    """
    path = new_work_dir(df.sparkSession, label)
    write_parquet_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The earliest completely written attempt folder under ``base``."""
    for name in list_children(spark, base):
        candidate = f"{base.rstrip('/')}/{name}"
        if not name.startswith(("_", ".")) and is_committed(spark, candidate):
            return candidate
    return None


def store_once(spark: SparkSession, df: DataFrame, base: str, partition_by: tuple[str, ...] = ()) -> str:
    """Store ``df`` under ``base`` unless an earlier attempt already did.

    Returns the folder holding the stored rows. A restarted job therefore
    reuses what its stopped predecessor committed (the same pseudonyms, the
    same ids) instead of drawing new ones; unfinished attempts are ignored.
    """
    done = committed_attempt(spark, base)
    if done is not None:
        return done
    target = f"{base.rstrip('/')}/{attempt_name()}"
    write_parquet_once(df, target, partition_by)
    return target


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: a unique temporary name, then a rename."""
    fs, target = _path(spark, path)
    jvm = spark.sparkContext._jvm
    temporary = jvm.org.apache.hadoop.fs.Path(f"{path}.{attempt_name()}.tmp")
    stream = fs.create(temporary, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    if not fs.rename(temporary, target):
        raise FileExistsError(f"{path} was written by another run")


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def claim(spark: SparkSession, location: str, request: str) -> None:
    """Reserve ``location`` for one job with its inputs and parameters.

    The same request may come back to finish a stopped run; any other is
    refused, as it would mix with what the first one stored.
    """
    path = f"{location.rstrip('/')}/_request"
    given = read_text(spark, path)
    if given is None:
        write_text(spark, path, request)
    elif given != request:
        raise ValueError(f"{location} holds the work of another run: {given}")


def write_manifest(spark: SparkSession, location: str, tables: dict[str, list[str]]) -> None:
    """Commit a result set: the folders that make up each of its tables.

    The manifest is one small file, ``<location>/_tables``, with a
    ``table<TAB>folder`` line per folder; it appears in a single rename, so a
    reader sees either no result set or a complete one.
    """
    lines = [f"{name}\t{path}" for name, paths in tables.items() for path in paths]
    if exists(spark, f"{location.rstrip('/')}/{MANIFEST}"):
        raise FileExistsError(f"{location} already holds a committed result set")
    write_text(spark, f"{location.rstrip('/')}/{MANIFEST}", "\n".join(lines) + "\n")


def read_manifest(spark: SparkSession, location: str) -> dict[str, list[str]] | None:
    """The committed manifest of a result set, or None if it has none, as databases do."""
    if location.startswith(DATABASES):
        return None
    text = read_text(spark, f"{location.rstrip('/')}/{MANIFEST}")
    if text is None:
        return None
    tables: dict[str, list[str]] = {}
    for line in text.splitlines():
        if line.strip():
            name, path = line.split("\t", 1)
            tables.setdefault(name, []).append(path)
    return tables
