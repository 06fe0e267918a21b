"""Where a run keeps its published outputs.

Published tables, snapshots, exports and checkpoints must live on storage
every executor can reach. The session names that place in
``spark.checkpoint.dir``; each run takes a new folder below it, so runs never
share or clean up each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a folder on shared storage "
            "for published outputs and checkpoints"
        )
    return root.rstrip("/")


def new_run(spark: SparkSession, label: str) -> tuple[str, str]:
    """A fresh output folder and a matching database name for one run."""
    tag = uuid.uuid4().hex[:12]
    return f"{shared_root(spark)}/rainfare-runs/{label}-{tag}", f"{label}_{tag}"
