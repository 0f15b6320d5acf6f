"""Session helpers: a tuned local/cluster session and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every tidemark job relies on. Times are UTC throughout; AQE
# re-plans joins and coalesces shuffle partitions at runtime toward the
# advisory size, and splits skewed join partitions (one user can hold a large
# share of all rows). Scan splits and shuffle partitions aim at ~128 MB each,
# which fits executor memory with room for sort and aggregation buffers.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    # Streaming state (de-duplication, windows, sessions, joins) in RocksDB on
    # local disk rather than in executor heap; checkpoints stay in the shared folder.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Rows that Python workers take at a time; whole documents may be large.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with tidemark's defaults.

    On a cluster pass ``master=None`` and let ``spark-submit`` decide; size
    ``shuffle_partitions`` to the data (a few hundred MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply the SQL settings that can change on a running session. The time
    zone is always UTC; the others give way to values the session already has."""
    for k, v in SESSION_DEFAULTS.items():
        if k.startswith("spark.sql."):
            spark.conf.set(k, v if k == "spark.sql.session.timeZone" else spark.conf.get(k, v))


def ensure_utc(spark: SparkSession) -> None:
    """Run in UTC: dates, hours and parsed times of the questionnaire data are UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, keyed result tables and lineage cuts go below it,
    so that every executor and a restarted driver see the same files.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            if not root:
                root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: tidemark keeps checkpoints and "
            "result tables in that shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tidemark/{job}/{uuid.uuid4().hex}"
