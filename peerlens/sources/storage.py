"""Work folders for jobs that write files.

Jobs that land, export or stream files write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), never a machine-local temporary
folder, so every executor and a restarted driver see the same files. Each run
takes a new, uniquely named folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 64


@contextmanager
def many_small_folders(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark lists folders in at most ``LISTING_TASKS`` tasks.

    By default each folder is a task of its own, which takes far longer to start than to run.
    """
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


def _context_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Spark Connect sessions expose no SparkContext.
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only a
    session with a ``local`` master and neither setting gets a folder of its own,
    since all of its tasks share one machine; on a cluster a missing setting is
    an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _context_dir(spark)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local"):
            raise RuntimeError(
                "no shared folder configured: set spark.checkpoint.dir for this session"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="peerlens-checkpoint-"))
        root = _context_dir(spark)
    return root.rstrip("/")


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/peerlens/{label}-{uuid.uuid4().hex}"
