"""Where jobs put what they write when the caller names no location.

Jobs that must write (tables, checkpoints, quarantines) default to a fresh
folder under the shared folder the session names in ``spark.checkpoint.dir``,
so every executor and a restarted driver see the same files.  Nothing is ever
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from encore.sources.checkpoints import shared_root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of ``name`` under the shared root."""
    return f"{shared_root(spark)}/encore/{name}-{uuid.uuid4().hex[:12]}"
