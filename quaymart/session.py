"""Session settings the jobs rely on, and where they keep intermediate data.

Intermediate tables (numbered keys, staging, mart versions of a one-off
query) live under the cluster's shared checkpoint folder, the one named by
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the plans are written for: adaptive execution re-plans joins at
# runtime (broadcast only when the measured side is small, split skewed
# partitions), ANSI mode makes bad casts fail instead of silently nulling.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quaymart", extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings above, for local runs and tests."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a temporary one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quaymart-ckpt-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/quaymart/{label}-{uuid.uuid4().hex[:12]}"


def run_concurrently(*steps):
    """Run independent driver-side steps (each submitting its own Spark jobs) side by side.

    Spark schedules jobs from several driver threads together, so small
    independent stages share the executors instead of queueing.  Returns the
    results in order; the first error is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def materialize(df, label: str = "stage"):
    """Write ``df`` once to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage like a checkpoint, with one write instead of two
    passes, and the re-read gets Parquet's column pruning and statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder itself (``spark.checkpoint.dir``), for data that outlives a session.

    Spark's own checkpoint folder is a per-session subfolder of it; published
    marts belong to the shared folder so that later sessions read them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or ensure_checkpoint_dir(spark)).rstrip("/")
