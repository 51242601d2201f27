"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from functools import cache
from importlib import resources

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LOCAL_WORK = {}


def build_session(master: str = "local[*]", app: str = "cropgap", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (or a checkpoint folder set
    on the context). Only a local-mode session with neither gets a fresh
    temporary folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            base = None
    current = sc.getCheckpointDir()
    if base:
        if current is None:
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    key = sc.applicationId
    if key in _LOCAL_WORK:
        return _LOCAL_WORK[key]
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    base = tempfile.mkdtemp(prefix="cropgap-")
    sc.setCheckpointDir(os.path.join(base, "checkpoints"))
    _LOCAL_WORK[key] = base
    return base


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A fixed path under the work folder; reruns replace what is there."""
    return "/".join([work_dir(spark), *parts])


def input_version(spark: SparkSession, folder: str, tables: str = "*") -> str:
    """A digest of the table files' paths, sizes and modification times and of the library's code.

    The files' contents are not read. ``tables`` is a glob of table names.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{folder.rstrip('/')}/{tables}.parquet").select("path", "length", "modificationTime"))
    row = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count("*"), F.sum("length"), F.sum(row)).first()
    return hashlib.sha1("|".join(map(str, (code_version(), folder, *found))).encode()).hexdigest()[:16]


@cache
def code_version() -> str:
    """A digest of the code that makes stored tables and models.

    It is part of their names, so that a changed library doesn't serve what an earlier one made.
    """
    digest = hashlib.sha1()
    for package in ("functions", "operators", "plans", "sources", "streaming"):
        for file in sorted((resources.files("cropgap") / package).iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                digest.update(file.read_bytes())
    return digest.hexdigest()[:12]


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` and finished."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def run_path(spark: SparkSession, folder: str, *parts: str) -> str:
    """A fixed path for the outputs from one state of a data folder.

    Reruns replace or resume what is there; changed input files lead to a new path.
    """
    key = input_version(spark, folder)
    return stable_path(spark, "runs", key, *parts)
