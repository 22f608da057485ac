"""Spark session settings and the shared work folder.

Jobs that persist state (published tables, streaming checkpoints, lineage
cuts) write below the folder the cluster names in ``spark.checkpoint.dir``.
The library never picks a machine-local folder on a cluster; only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the library relies on: UTC wall-clock parsing, AQE for runtime
# re-planning (coalescing, skew splitting, size-checked broadcast), and no
# web UI or console progress bars.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Let joins on (order_id, order_item_id) reuse a partitioning by order_id,
    # so the order-keyed inputs of the fact are shuffled once each.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Checkpoint files Spark wrote for a result are removed once nothing
    # refers to that result any more, so repeated reports do not pile up
    # data in the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(master: str | None = None, app_name: str = "returnscope",
                shuffle_partitions: int | None = None,
                extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library.

    ``master`` is only set when given, so ``spark-submit`` keeps control on a
    cluster. ``shuffle_partitions`` should follow the data size: a few times
    the core count for local runs, sized so a partition holds 100-200 MB at
    cluster scale.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from ``spark.checkpoint.dir``. When it is unset, a local session gets
    a new temporary folder (made once per session); a cluster session fails
    loudly instead of writing to one machine's disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="returnscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh sub-folder of the shared folder for one run of one job."""
    import uuid

    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared folder (a reliable
    checkpoint), for results that are read more than once: later reads scan
    the stored rows instead of recomputing the plan, and a lost executor
    does not force a recompute from the raw feeds."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(df.sparkSession))
    return df.checkpoint(eager=True)
