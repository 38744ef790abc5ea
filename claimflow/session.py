"""Session settings and the shared working folder.

Jobs write intermediate and published data below the folder that the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared by
all executors (HDFS, an object store or a network mount), so a lost
executor never takes data with it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: AQE to re-plan joins and coalesce partitions at
# run time, skew-join splitting for hot keys, UTC for timestamps, ANSI casts.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Remove a checkpoint's files once nothing refers to it any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Target bytes per shuffle partition when sizing from the input volume.
PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, minimum: int = 8) -> int:
    """Shuffle partitions for a job reading ``input_bytes``.

    Start with about one partition per 128 MiB of input: adaptive execution
    merges small partitions after each shuffle, but cannot split ordinary
    ones, so too few partitions would spill at scale.
    """
    return max(minimum, -(-input_bytes // PARTITION_BYTES))


def build_session(master: str | None = None, app_name: str = "claimflow",
                  extra: dict[str, str] | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    ``shuffle_partitions`` (see :func:`shuffle_partitions_for`) sets the
    initial partition count of every shuffle; adaptive execution coalesces
    from there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    for key, value in {**conf, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext or from ``spark.checkpoint.dir``.  Only when
    neither names one (a local test session) is a fresh folder created and
    registered, so ``DataFrame.checkpoint()`` works everywhere.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="claimflow-checkpoints-")
    sc.setCheckpointDir(configured)
    current = sc.getCheckpointDir() or configured
    return current.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` materialised in the session's checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries run inside remove their shuffle files when they end.

    Otherwise the files stay on the executors' disks until the driver happens
    to collect its garbage, while later steps already write theirs.
    """
    earlier = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if earlier is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, earlier)


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique location below the checkpoint folder for one run."""
    root = checkpoint_root(spark)
    # SparkContext.getCheckpointDir() appends a per-application folder, so
    # outputs of one application stay together.
    return f"{root}/claimflow/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local(path: str) -> bool:
    """Whether ``path`` is on the local file system."""
    return "://" not in path or path.startswith("file:")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the session reaches."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
