"""Session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Default reporting clock: the close of the archive period the reports describe.
# Set the Spark conf ``yieldlab.asOf`` (or pass ``as_of``) to report at another instant.
DEFAULT_AS_OF = "2026-01-01 00:00:00"


def resolve_as_of(spark: SparkSession, as_of: str | None = None) -> str:
    """The reporting instant: the argument, else ``yieldlab.asOf``, else the default."""
    if as_of is not None:
        return as_of
    return spark.conf.get("yieldlab.asOf", DEFAULT_AS_OF)


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for.

    - No web UI: batch jobs report through logs and event logs instead.
    - UTC session clock, so day and hour buckets of zone-less times are stable.
    - Adaptive execution with skew handling and partition coalescing.
    - Log archives are millions of ~10 KB files: a 64 KB open cost lets each
      read task pack about two thousand files into its 128 MB split instead of
      the 32 that Spark's 4 MB default allows.
    """
    return {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.files.maxPartitionBytes": "128m",
        "spark.sql.files.openCostInBytes": "65536",
        "spark.sql.ansi.enabled": "true",
    }


def build_session(master: str | None = None, app_name: str = "yieldlab",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**recommended_conf(), **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session (see :func:`shared_dir`)."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        base = tempfile.mkdtemp(prefix="yieldlab-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint in the shared checkpoint folder.

    Used where one expensive input feeds several branches of a job: it is
    computed once, and a lost executor does not force recomputing it.
    """
    checkpoint_base(df.sparkSession)
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the cluster's shared checkpoint directory.

    Output tables of maintenance and ingest jobs go here unless the caller names
    a location. The folder comes from ``spark.checkpoint.dir``, which every
    executor can reach. Only a local-mode session without that setting gets a
    private temporary folder, which is then also set as its checkpoint directory.
    """
    base = checkpoint_base(spark)
    return f"{base.rstrip('/')}/{kind}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, kind: str = "table") -> DataFrame:
    """``df`` as a Parquet table in the shared folder, reread from there.

    Loops that reread their tables have plans that do not grow. Several readers
    of one table each load only the columns they use, and the size of the table
    is known to the joins that follow.
    """
    path = shared_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def text_batches(spark: SparkSession, rows: int = 4096) -> Iterator[None]:
    """Within the block, Python tasks get at most ``rows`` rows at a time.

    Spark's default of 10,000 rows takes a lot of memory where rows hold whole
    documents: each batch is held by the executor and by its Python worker.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def temporary(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` as a table like :func:`written`, removed at the end of the block."""
    spark = df.sparkSession
    path = shared_dir(spark, "temporary")
    df.write.parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
