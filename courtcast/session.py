"""Session settings and the shared folder that jobs write their tables under."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock (feed instants are UTC) and
# adaptive execution, which coalesces small shuffles and splits skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName("courtcast")
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; New York days are derived explicitly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables, models and checkpoints below it so that every
    executor sees them and they outlive a lost executor. A local-mode session
    without the setting (a single machine, as in tests) gets a fresh folder;
    a cluster session without it is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    path = tempfile.mkdtemp(prefix="courtcast-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, kind: str) -> str:
    """A new folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/courtcast/{kind}/{uuid.uuid4().hex}"


def staged(rows: DataFrame, kind: str = "staging") -> tuple[DataFrame, str]:
    """``rows`` written once to a new folder and read back, and that folder.
    Unlike a cache, the result survives lost executors and takes none of their memory."""
    path = run_dir(rows.sparkSession, kind)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path


def remove_staged(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`staged` made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
