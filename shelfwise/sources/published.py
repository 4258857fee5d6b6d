"""Results that replace earlier ones without a moment in which there is none.

Each run writes to a folder of its own under a root and is then appended to the
root's ledger. Readers take the latest run in it, so a job that stops part-way
is never seen, and a rerun takes the place of the run before. Older runs
are left for a retention job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_CURRENT = "_current"


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder under ``root`` and make it the current one; returns the run's id."""
    root, run_id = root.rstrip("/"), uuid.uuid4().hex
    write(f"{root}/runs/{run_id}")
    published = spark.range(1).select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("published_at"))
    published.write.mode("append").json(f"{root}/{_CURRENT}")
    return run_id


def current_run(spark: SparkSession, root: str) -> str:
    """Id of the latest published run under ``root``."""
    ledger = spark.read.schema("run_id string, published_at timestamp").json(f"{root.rstrip('/')}/{_CURRENT}")
    return ledger.orderBy(F.desc("published_at"), F.desc("run_id")).first()[0]


def current_folder(spark: SparkSession, root: str) -> str:
    """Folder of the latest published run under ``root``."""
    return f"{root.rstrip('/')}/runs/{current_run(spark, root)}"
