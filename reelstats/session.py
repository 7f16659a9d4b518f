"""Session helpers: a configured session for command-line runs and the
shared working folder for written intermediate tables and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "reelstats", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """Get or create a session with adaptive execution and a UTC clock.

    On a cluster leave ``master`` unset so that ``spark-submit`` decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The folder in which the session keeps checkpoints, shared by the cluster.

    It is the one set with ``spark.checkpoint.dir`` or ``setCheckpointDir``.
    A local session without either gets a new temporary folder; on a cluster
    that would be lost to other machines, so there it is an error.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            root = tempfile.mkdtemp(prefix="reelstats-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/reelstats/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written under the checkpoint root and read back, for rounds that build on each other.

    Unlike after ``checkpoint()``, Spark then knows the table's real size.
    Estimates carried from round to round multiply with every join, until
    planning takes longer than the work and no small table is broadcast.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lake_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The folder in which ``job`` keeps its tables made from those in ``tables_dir``.

    It is the same for every run, so a rerun replaces the tables. It lies
    under ``spark.reelstats.lake.dir`` or else the checkpoint folder.
    """
    root = spark.conf.get("spark.reelstats.lake.dir", None) or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{root.rstrip('/')}/reelstats-lake/{source}/{job}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(table_path(tables_dir, name))
