"""Session settings and the shared work area that jobs write into.

Jobs that publish, snapshot or stream need a folder every executor can reach.
They take it from the session's ``spark.checkpoint.dir`` (the cluster's shared
checkpoint folder).  Only a local session with no checkpoint folder gets a
fresh private one, so that tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_TIDEMARK_SUBDIR = "tidemark"

# Settings that suit every job in this package; see ``recommended_conf``.
RECOMMENDED_CONF = {
    # Re-plan at run time: coalesce small shuffles, split skewed join
    # partitions, and turn joins into broadcasts once a side is measured small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Wall-clock times are timestamp_ntz; keep any zoned conversion neutral.
    "spark.sql.session.timeZone": "UTC",
    # Overflow and bad casts fail instead of producing wrong numbers.
    "spark.sql.ansi.enabled": "true",
    # Streaming de-duplication keeps every reported row; keep that state on
    # local disk rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def recommended_conf(shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings to apply when building a session for these jobs."""
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def build_session(
    master: str | None = None, app_name: str = "tidemark", ui: bool = False, **extra: str
) -> SparkSession:
    """Create or get a session with ``recommended_conf`` plus ``extra`` settings.

    The web UI stays off unless ``ui=True``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {**recommended_conf(), "spark.ui.enabled": str(ui).lower(), **extra}
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    When neither is set and the session runs in local mode, a new private
    folder is created and installed; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        # The configured root, not the context's own sub-folder, so that
        # fixed locations such as the published manifest stay the same
        # from one run to the next.
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_area(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder reserved for these jobs."""
    root = checkpoint_dir(spark).rstrip("/")
    return "/".join([root, _TIDEMARK_SUBDIR, *parts])
