"""Session helpers shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Window ends, report text and timestamp columns are defined in UTC, so every
    job sets this before it builds a plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that materialise tables, checkpoints or stream state write below it, so
    that a lost executor never takes a job's intermediate files with it. Only a
    session that runs in a single process may go without the setting: it gets a
    fresh temporary folder.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="ringtide-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return (spark.conf.get("spark.checkpoint.dir", None) or base).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint folder."""
    return f"{shared_dir(spark)}/ringtide/{job}-{uuid.uuid4().hex[:12]}"
