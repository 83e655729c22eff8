"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: a UTC session clock (zone-less timestamps
# stay zone-less), adaptive execution for runtime re-planning of joins and
# partition counts, and skew-join splitting for hot keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "wattlane",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the library's defaults.

    On a cluster pass ``master=None`` and let the submitter choose; locally,
    ``local[N]`` with ``shuffle_partitions`` near N avoids tiny tasks.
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
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Set the runtime SQL settings the operators rely on, on an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql.") and key != "spark.sql.execution.arrow.pyspark.enabled":
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep stream state write below it, so the folder
    must be on storage every executor can reach. Raises if it is unset; tests
    set their own with :func:`ensure_checkpoint_dir`.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def work_root(spark: SparkSession) -> str:
    """The folder jobs write their outputs, logs and lineage cuts below.

    This is ``spark.checkpoint.dir``. Only a local-mode session, where every
    task runs in one process on one machine, may fall back to a fresh
    temporary folder when it is unset; on a cluster it must be configured.
    """
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local"):
            raise
    return ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="wattlane-work-"))


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when none is set."""
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        os.makedirs(fallback, exist_ok=True)
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, run-unique folder below the shared checkpoint root."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return "/".join([root, "wattlane", *parts, uuid.uuid4().hex])


def named_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder below the shared checkpoint root, the same on every run."""
    return "/".join([work_root(spark), "wattlane", *parts])


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stable folder below the shared checkpoint root for outputs derived from ``data_dir``.

    Outputs of different input folders never share a folder; reruns on the
    same input land in the same place.
    """
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return named_path(spark, *parts, tag)


def cut_lineage(df):
    """Write ``df`` once as a Parquet stage table below the shared work folder and read it back.

    Used where one intermediate result feeds several branches of a plan, so
    that it is computed once and later stages read the stored files instead
    of recomputing it; a lost executor re-reads the files. (A reliable
    ``checkpoint()`` would compute the plan twice: once for the action and
    once to write the checkpoint.)
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stages")
    df.write.parquet(path)
    return spark.read.parquet(path)


def fit_parallelism(spark: SparkSession, wanted: int) -> int:
    """How many model fits to run at once.

    In local mode every fit shares the driver's heap, so at most one fit per
    GB of ``spark.driver.memory`` runs at a time; on a cluster, ``wanted``.
    """
    if not spark.sparkContext.master.startswith("local"):
        return wanted
    text = spark.sparkContext.getConf().get("spark.driver.memory", "1g").strip().lower()
    units = {"k": 1 / (1 << 20), "m": 1 / 1024, "g": 1, "t": 1024}
    gb = float(text[:-1]) * units[text[-1]] if text[-1] in units else float(text) / (1 << 30)
    return max(1, min(wanted, int(gb)))
