"""Where jobs put the folders they write when the caller names none.

Output goes under the shared folder the cluster names in
``spark.checkpoint.dir``, never under a machine-local temporary folder,
because every executor must reach it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session names none."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def job_path(spark: SparkSession, *parts: str) -> str:
    """A folder for a job's output inside the shared folder, stable for the application.

    The application id keeps each run's folders apart, so a job that
    replaces its output only ever replaces what the same run wrote.
    """
    return "/".join([shared_dir(spark), "tillroll", spark.sparkContext.applicationId, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder inside the shared folder."""
    return job_path(spark, *parts, uuid.uuid4().hex)


def fresh_name(prefix: str) -> str:
    """A new catalogue table name."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"
