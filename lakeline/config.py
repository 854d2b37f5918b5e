"""Session-level helpers: the shared work folder, scratch locations and small file-system calls.

Jobs that must write state (checkpoints, staging, outputs of scenario runs) put it under the
folder named by the session setting ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage; only a local session without the setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared work folder: ``spark.checkpoint.dir``, or the context's checkpoint folder.

    A local session without either gets a new temporary folder, installed as its checkpoint
    folder.  A cluster session without one is an error, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running lakeline jobs")
        root = tempfile.mkdtemp(prefix="lakeline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``lakeline`` importable in executor Python workers (once per application).

    Python tasks that call lakeline code (the HTTP fetch) need the package on the workers; it is
    zipped on the driver and distributed with ``addPyFile``.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lakeline-pkg-"), "lakeline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


@contextmanager
def small_files(spark: SparkSession) -> Iterator[None]:
    """Let a task read many small files, for the jobs that run inside the block.

    Spark counts each file as 4 MB larger than it is, so a folder of small files would give a task, and in
    a copy of the table an output file, to every few of them.  A value set for the session is kept.
    """
    if spark.conf.get(OPEN_COST_KEY, None) is not None:
        yield
        return
    spark.conf.set(OPEN_COST_KEY, "64k")
    try:
        yield
    finally:
        spark.conf.unset(OPEN_COST_KEY)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the work root, unique to this call."""
    return f"{work_root(spark)}/lakeline/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (metadata only), skipping hidden ones."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def list_files(spark: SparkSession, path: str, limit: int = 1) -> list[str]:
    """Up to ``limit`` data file paths under ``path``, recursively, skipping hidden files and folders."""
    fs, p = _fs(spark, path)
    out: list[str] = []
    if not fs.exists(p):
        return out
    base = p.toUri().getPath().rstrip("/")
    it = fs.listFiles(p, True)
    while it.hasNext() and len(out) < limit:
        fp = it.next().getPath()
        rel = fp.toUri().getPath()[len(base):]
        if not any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            out.append(fp.toString())
    return out


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` was committed, as told by its ``_SUCCESS`` marker."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def create_marker(spark: SparkSession, path: str) -> None:
    """Declare what was written to ``path`` complete."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    fs.create(p, True).close()


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created itself in this run (staging areas only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
