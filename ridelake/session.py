"""Session helpers: the settings every job relies on and the shared work area."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Trip times are each city's wall clock stored as UTC instants; every calendar
# key (hour, weekday, month) must be taken in UTC so nothing shifts.
REQUIRED_TIME_ZONE = "UTC"


def build_session(master: str = "local[*]", app_name: str = "ridelake",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session configured for the library.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time, which matters because one feed, station or bicycle can
    hold a large share of all trips.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.session.timeZone", REQUIRED_TIME_ZONE)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "256m")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (calendar keys are taken in it)."""
    spark.conf.set("spark.sql.session.timeZone", REQUIRED_TIME_ZONE)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    The library never invents a machine-local folder: a job that needs a work
    area fails with a clear message when the session names none.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir on the session "
            "(a folder every executor can reach)."
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared work area for one run's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used by iterative jobs so their plans stay short; a lost executor
    re-reads the checkpoint instead of recomputing the whole history.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
