"""Where jobs keep the tables they write between stages.

Stored stages live under the folder the cluster names in
``spark.checkpoint.dir``: a shared, reliable file system that every executor
and the Spark driver can reach. Only a local-mode session without that setting
gets a fresh scratch folder of its own, because there the only machine is the
local one.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "written_at long, path string, version string"

_LOCAL_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, made if local and unset."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder: stored stages and "
            "checkpoints must survive the loss of an executor")
    key = sc.applicationId
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="cardwise-")
        sc.setCheckpointDir(os.path.join(_LOCAL_SCRATCH[key], "checkpoints"))
    return _LOCAL_SCRATCH[key]


def stage_path(spark: SparkSession, name: str, source: str) -> str:
    """A fixed folder for what is kept about a named stage (the feature table, the
    model) of one data source, so that runs over different data stay apart."""
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/cardwise/{name}-{key}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new folder that no other run uses."""
    return f"{shared_dir(spark)}/cardwise/runs/{name}-{uuid.uuid4().hex}"


def input_version(spark: SparkSession, *paths: str) -> str:
    """A short key of the files under the paths: it changes when a file is added,
    removed or rewritten. Only names, sizes and times are read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}-{(row[1] or 0) & (1 << 64) - 1:016x}"


def publish(spark: SparkSession, name: str, source: str, path: str, version: str = "") -> None:
    """Make the finished table at ``path`` the current one of a stage of a source.

    Every version of a stage lies in a folder of its own, and this adds one line to
    the stage's list of versions. Tables read from earlier versions stay readable, and
    a run that fails half-way is never seen.
    """
    line = spark.createDataFrame([(time.time_ns(), path, version)], VERSIONS)
    line.coalesce(1).write.mode("append").json(stage_path(spark, name, source))


def published(spark: SparkSession, name: str, source: str, version: str | None = None) -> str | None:
    """Path of the current table of a stage (made from the given input version, if
    any), or None if there is none yet."""
    try:
        lines = spark.read.schema(VERSIONS).json(stage_path(spark, name, source))
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    if version is not None:
        lines = lines.filter(F.col("version") == version)
    last = lines.orderBy(F.desc("written_at")).first()
    return last["path"] if last else None


def store_bucketed(df: DataFrame, name: str, key: str, buckets: int) -> DataFrame:
    """Store a table in buckets of a key and read it back.

    Tables with the same key and number of buckets join without a shuffle. Only tables
    that the session's catalogue knows keep their buckets, so each run adds one under a
    name of its own, with its files in the shared folder.
    """
    path = fresh_path(df.sparkSession, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table)
    return df.sparkSession.table(table)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a frame in the shared checkpoint folder and start a new lineage.

    A reliable checkpoint, so a lost executor never forces a replay of the
    whole history that produced the frame.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def frees_shuffles(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For a job over a DataFrame that stores its result round after round.

    Spark keeps the shuffle files of all rounds until its memory is cleaned, which may be
    never in a short run. With this, each action removes its own when it ends; Spark makes
    them again should a lost executor need them.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    @wraps(job)
    def run(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        before = conf.get(setting)
        conf.set(setting, "true")
        try:
            return job(df, *args, **kwargs)
        finally:
            conf.set(setting, before)
    return run
