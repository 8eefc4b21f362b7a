"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# SQL settings every job needs. JSON request bodies may repeat a key; like
# Python's json module the last value must win, which the variant parser only
# does when duplicate keys are allowed.
REQUIRED_CONF = {
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Settings that matter at scale but are left to the cluster when already set.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Counting streams keep every request id they have seen, more than fits in memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators need; return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it. When the setting is
    absent in a local session (as in tests) a fresh local folder is made and
    registered as the checkpoint folder, so ``DataFrame.checkpoint`` works too.
    On a cluster the setting is required: a machine-local folder would not
    survive the loss of an executor.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = jdir.get() if jdir.isDefined() else None
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="shopflow-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", configured)
        spark.conf.set("spark.checkpoint.dir", configured)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the shared folder for one run of ``job``."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def signing_key(spark: SparkSession) -> str:
    """The gateway's HS256 key, from ``spark.shopflow.signingKey`` or
    the ``SHOPFLOW_SIGNING_KEY`` environment variable."""
    key = spark.conf.get("spark.shopflow.signingKey", None) or os.environ.get("SHOPFLOW_SIGNING_KEY")
    if not key:
        raise ValueError(
            "no signing key: set spark.shopflow.signingKey or SHOPFLOW_SIGNING_KEY"
        )
    return key
