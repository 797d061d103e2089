"""Session defaults and the shared work area that jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and shuffle sizes from
# runtime statistics (broadcast only when the measured side is small, split skewed
# partitions), and the UI server stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Applications whose executors have this package.
_shipped: set[str] = set()


def build_session(app: str = "feedmart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name shared storage. Only a local-mode session without it
    gets a fresh private folder, so that tests and single-machine runs work out of the box.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running feedmart jobs")
        root = tempfile.mkdtemp(prefix="feedmart-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def work_area(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` inside the shared checkpoint folder."""
    root = _checkpoint_root(spark)
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that they need no installed copy."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="feedmart-library-"), "feedmart-library.zip")
    with zipfile.ZipFile(archive, "w") as target:
        for file in package.rglob("*.py"):
            target.write(file, Path(package.name) / file.relative_to(package))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists, asked through Hadoop so that any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


__all__ = ["build_session", "work_area", "path_exists", "ship_library", "DEFAULT_CONF"]
