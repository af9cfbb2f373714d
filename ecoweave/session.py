"""Session helpers: a sensible local session and the shared folder for lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ecoweave", checkpoint_dir: str | None = None
) -> SparkSession:
    """A single-machine session for development and tests (no web UI, AQE on).

    ``checkpoint_dir`` is the folder for lineage cuts and side outputs; on a cluster it is the
    shared folder named by ``spark.checkpoint.dir`` and is not set here.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or write side tables put them here, because executors may be lost and
    a machine-local folder would not survive that.  The setting is read from the session; a
    caller that runs without one (a test) must set it first.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder first")
        # A single-machine session without the setting gets its own scratch folder.
        path = tempfile.mkdtemp(prefix="ecoweave-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def side_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one side output of one run."""
    return os.path.join(shared_dir(spark), "ecoweave", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder and continue from it."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it from there.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = side_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, name: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write each table of one job run to a fresh folder under the shared checkpoint folder and
    return them read back, so side outputs (rejects, review lists) are stored, not just planned."""
    root = side_path(spark, name)
    out = {}
    for key, df in tables.items():
        path = os.path.join(root, key)
        df.write.parquet(path)
        out[key] = spark.read.parquet(path)
    return out
