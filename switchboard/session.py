"""Session-level helpers: where fitted models and lineage cuts are stored."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints, saved models and stream state.

    Taken from ``spark.checkpoint.dir``. In local mode, where no cluster folder
    exists, an unset setting is filled with a fresh temporary folder; on a
    cluster an unset setting is an error, because machine-local folders are not
    visible to every executor.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = conf or sc.getCheckpointDir()
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="switchboard-")
    spark.conf.set("spark.checkpoint.dir", path)
    sc.setCheckpointDir(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back: computed once, and safe when executors are lost."""
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def artifact_dir(spark: SparkSession, kind: str, data_root: str) -> str:
    """Folder for an artifact (model, table) fitted on the tables under ``data_root``."""
    jpath, fs = file_system(spark, data_root)
    key = hashlib.sha1(fs.makeQualified(jpath).toString().encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/switchboard/{kind}/{key}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def file_system(spark: SparkSession, path: str):
    """(Hadoop path, file system) for ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    jpath, fs = file_system(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def new_version(spark: SparkSession, kind: str, data_root: str) -> str:
    """A fresh folder for one fit of artifact ``kind``; earlier versions are left in place."""
    return f"{artifact_dir(spark, kind, data_root)}/v{time.time_ns():020d}"


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Mark a version folder as fully written; readers ignore versions without the mark."""
    jpath, fs = file_system(spark, f"{version_path}/_COMPLETE")
    fs.create(jpath, True).close()


def latest_version(spark: SparkSession, kind: str, data_root: str) -> str | None:
    """The newest completely written version of artifact ``kind``, or None."""
    base = artifact_dir(spark, kind, data_root)
    for name in reversed(list_dir(spark, base)):
        if name.startswith("v") and path_exists(spark, f"{base}/{name}/_COMPLETE"):
            return f"{base}/{name}"
    return None


ROWS_PER_FIT_PARTITION = 50_000


def sized_for_fit(df: DataFrame, rows: int | None = None, even: bool = False) -> DataFrame:
    """``df`` with one partition per 50,000 rows, but no fewer than the cluster's cores.

    Every optimiser iteration is a Spark job over all partitions, so many tiny
    partitions cost scheduling waves without adding useful parallelism; one
    partition per core keeps every core busy in a single wave, and large inputs
    keep one partition per 50,000 rows. Only ever reduces partitions.

    ``even`` deals more than 50,000 rows out anew, equally many to each partition
    and as many partitions to each core, for learners that wait for the slowest
    task hundreds of times.
    """
    n = df.count() if rows is None else rows
    cores = df.sparkSession.sparkContext.defaultParallelism
    if even and n > ROWS_PER_FIT_PARTITION:
        return df.repartition(cores * -(-n // (ROWS_PER_FIT_PARTITION * cores)))
    target = max(cores, -(-n // ROWS_PER_FIT_PARTITION))
    return df.coalesce(target)
