"""Session-level helpers: where a job may write its working files.

Jobs that materialize intermediate results write them below the shared folder
named by ``spark.checkpoint.dir``, which every executor can reach.  Only a
local-mode session without that setting gets a private folder of its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The value comes from ``spark.checkpoint.dir`` or from an earlier
    ``setCheckpointDir``.  When neither is set and the session runs in local
    mode, a fresh folder is created and registered; on a cluster a missing
    setting is an error, because a machine-local folder would not be visible
    to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have
        # the setting itself.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all executors share"
        ) from None
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="stratum-checkpoints-")
    log.warning("spark.checkpoint.dir is unset; using local folder %s", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder below the checkpoint root, one per call."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
