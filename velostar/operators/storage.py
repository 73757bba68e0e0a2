"""The cluster's shared folder for checkpoints, warehouse runs and stream state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    When the session has none (a local session, as in tests), a fresh folder, on a cluster inside the warehouse, is created and set
    as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = _context(spark)
    current = sc.getCheckpointDir() if sc is not None else None
    if configured:
        if sc is not None and current is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if sc is not None and sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="velostar-checkpoints-")
    else:
        # On a cluster, a folder of this machine would be out of the executors' sight.
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/velostar-checkpoints-{uuid.uuid4().hex}"
    if sc is not None:
        sc.setCheckpointDir(folder)
    return folder


def _context(spark: SparkSession):
    try:
        return spark.sparkContext
    except Exception:
        # Spark Connect sessions have no SparkContext; the server's checkpoint folder applies.
        return None
