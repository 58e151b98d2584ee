"""Where jobs keep what they write: the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can
reach.  Jobs that persist tables (results, clean tables, streaming sinks and
checkpoints) write below it, never to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    On a cluster it must name a folder every executor reaches, and an unset
    value raises.  A local-mode session (one machine) without it gets a fresh
    folder of its own as the context's checkpoint folder, so later jobs reuse it.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = context.getCheckpointDir()
    if not path and context.master.startswith("local"):
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        path = context.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one job below the shared folder.

    With ``run`` None a fresh folder is named, so separate runs never see
    each other's files; pass a fixed ``run`` to resume or replace earlier work.
    """
    return os.path.join(shared_dir(spark), "pairflow", job, run or uuid.uuid4().hex)


def run_key(*parts: str) -> str:
    """A short stable name for a run over the given inputs."""
    return hashlib.sha1("\0".join(parts).encode()).hexdigest()[:16]


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder), on any file system Spark can reach."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def stored_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Data files at ``path`` (a file or a folder) as (name, bytes, modification time), by name."""
    fs, hpath = _hadoop_path(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    files = [(f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found if f.isFile()]
    return sorted(f for f in files if not f[0].startswith(("_", ".")))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, hpath = _hadoop_path(spark, path)
    return sorted(f.getPath().getName() for f in (fs.listStatus(hpath) if fs.exists(hpath) else []) if f.isDirectory())


def read_file(spark: SparkSession, path: str) -> str:
    """The text of one small file."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write one small file that appears whole or not at all; False if ``path`` exists already."""
    fs, target = _hadoop_path(spark, path)
    if fs.exists(target):
        return False
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    _, draft = _hadoop_path(spark, os.path.join(os.path.dirname(path), f".{uuid.uuid4().hex}"))
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        files.rename(draft, target, no_options)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller itself wrote in this run."""
    fs, hpath = _hadoop_path(spark, folder)
    fs.delete(hpath, True)
