"""Session helpers.

``local_session`` builds a tuned session for development and tests.
``shared_path`` resolves where a job keeps its outputs, tables and streaming
checkpoints: below ``spark.checkpoint.dir``, a folder that every executor of a
cluster can reach. The library never picks a machine-local folder on a
cluster; only a local session without that setting gets a fresh temporary one.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}
_STAGED: dict[int, str] = {}
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: str | int = "*", shuffle_partitions: int = 8,
                  app_name: str = "quarry", conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off;
    ``conf`` adds or overrides settings."""
    builder = SparkSession.builder
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return (builder.master(f"local[{cores}]").appName(app_name)
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(shuffle_partitions))
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local session, a fresh temporary folder
    is used and registered as the checkpoint folder; on a cluster the setting
    is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    key = sc.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="quarry-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(_LOCAL_ROOTS[key] + "/rdd")
    return _LOCAL_ROOTS[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/rdd")


def shared_path(spark: SparkSession, job: str, source: str | None = None) -> str:
    """Stable output folder of one job, keyed by the input it reads.

    Reruns on the same input land in the same folder, so writers in overwrite
    mode replace earlier output and streaming checkpoints resume.
    """
    path = f"{shared_root(spark)}/quarry/{job}"
    if source is not None:
        path += "/" + hashlib.sha1(source.encode()).hexdigest()[:12]
    return path


def job_database(spark: SparkSession, name: str) -> str:
    """Create (if missing) a catalog database for the job's managed tables.

    Its location sits under the shared folder and is unique per application,
    so a new session with an in-memory catalog never trips over table folders
    left by an earlier one.
    """
    app = spark.sparkContext.applicationId.replace("/", "_")
    location = f"{shared_root(spark)}/quarry/warehouse/{app}/{name}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def stage(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder under the shared folder and
    read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    only once (a checkpoint of an uncached DataFrame computes it twice), and
    a lost executor re-reads the written files instead of recomputing. Shuffle
    files of the write are deleted as soon as it is done.
    """
    spark = df.sparkSession
    app = spark.sparkContext.applicationId.replace("/", "_")
    path = f"{shared_root(spark)}/quarry/stage/{app}/{label}-{uuid.uuid4().hex}"
    earlier = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, earlier)
    staged = spark.read.schema(df.schema).parquet(path)
    staged._staged_path = path
    _STAGED[id(staged)] = path
    return staged


def discard(staged: DataFrame) -> None:
    """Delete the folder that ``stage`` wrote for this DataFrame.

    Call it once nothing lazy reads the DataFrame any more. Other DataFrames
    are left alone: only folders this process made through ``stage`` go.
    """
    path = getattr(staged, "_staged_path", None)
    if path is None or _STAGED.pop(id(staged), None) != path:
        return
    target = staged.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(staged.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
