"""SparkSession construction and the shared working folder.

Settings favour large inputs: adaptive execution re-plans joins from runtime
sizes (a small side becomes a broadcast only once its size is known), splits
skewed join partitions, and coalesces small shuffle partitions.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Timestamps in the tables are zone-free wall time.
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.sql.session.timeZone": "Asia/Seoul",
    "spark.ui.enabled": "false",
}


def cluster_conf(total_cores: int, shuffle_partitions_per_core: int = 3) -> dict[str, str]:
    """Settings for a cluster with `total_cores` executor cores.

    Shuffle partitions start at a few per core; adaptive execution coalesces
    them down to the advisory size and splits skewed ones, so this number is
    the ceiling for the widest stage (the candidate-pair fan-out asks for more
    when its bound requires).
    """
    return {"spark.sql.shuffle.partitions": str(max(200, total_cores * shuffle_partitions_per_core))}


def build_session(master: str | None = None, app_name: str = "oddsmith",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied on top of `conf`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_DIRS: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs write intermediate and output tables below it when the caller gives
    no explicit location; it must be on storage every executor can reach.
    Only a local-mode session without the setting gets a folder of its own
    (one process sees all its files there); elsewhere the setting is required.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_DIRS.get(sc.applicationId)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "or pass explicit output paths")
        path = _LOCAL_DIRS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="oddsmith-local-"))
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job`, below the shared folder."""
    return f"{shared_dir(spark)}/oddsmith/{job}/{uuid.uuid4().hex}"
