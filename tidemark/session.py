"""Session construction and shared working folders."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

# Settings every tidemark job expects: UTC wall clock for rendered times, adaptive execution
# (coalescing, skew-join splitting, runtime broadcast of small join sides) and Arrow transfer
# for the few pandas-backed operators.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tidemark", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    On a cluster leave ``master`` unset so that spark-submit decides.  ``shuffle_partitions``
    should be sized so that one shuffle partition fits comfortably in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Side outputs, stream checkpoints and lineage cuts of the ready-made jobs live under it, so
    that they survive the loss of any executor.  The setting is read from the session, never
    invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every node can reach")
    return path.rstrip("/")


def run_dir(spark: SparkSession, job_name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tidemark/{job_name}/{uuid.uuid4().hex}"


def output_dir(spark: SparkSession, job_name: str, tables_dir: str) -> str:
    """The folder of a job's outputs for one set of tables, the same in every run, so that a rerun
    replaces what the run before it wrote."""
    tables = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tidemark/{job_name}/{tables}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` (any file system Spark can read)."""
    try:
        spark.read.format("binaryFile").load(path).limit(1).count()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the running job has written, on any file system Spark can write to."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
