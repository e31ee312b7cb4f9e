"""Session settings and shared storage locations.

All time logic is in UTC: feed timestamps are instants, and hour buckets,
weekdays and dates are taken in UTC.  Jobs that write intermediate tables
place them under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never under a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; they are applied to an existing session.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# Feed records take very few bytes in a file: Spark's usual 128 MB of them are many million rows, all of which a
# task that sorts or groups what it reads would have to hold.
LARGEST_SPLIT = 32 << 20

# Shuffled readings take few bytes too. Adaptive execution joins small parts up to this size; at Spark's usual 64 MB
# a task would sort several million narrow rows.
LARGEST_JOINED_PARTS = 16 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on (UTC time, adaptive execution, how much one task reads)."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > LARGEST_SPLIT:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(LARGEST_SPLIT))
    joined = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    if spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(joined) > LARGEST_JOINED_PARTS:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(LARGEST_JOINED_PARTS))
    return spark


def build_session(master: str = "local[*]", app_name: str = "stationflow", **conf: str) -> SparkSession:
    """Create (or reuse) a session configured for the jobs; mainly for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.driver.memory": "8g",
        # Small local tables: let one file split into several scan tasks.
        "spark.sql.files.openCostInBytes": "1048576",
    }
    defaults.update(REQUIRED_CONF)
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a fresh folder of its own; a
    cluster session without one is an error, since a machine-local folder is
    not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stationflow-"))
        root = spark.sparkContext.getCheckpointDir()
    return qualified(spark, root)


def qualified(spark: SparkSession, path: str) -> str:
    """The full address of ``path``; one without a scheme lies in the cluster's default file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(target).toString().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/stationflow/{name}-{uuid.uuid4().hex[:12]}"
