"""Where jobs may write intermediate and output data.

The cluster names one shared, fault-tolerant folder in ``spark.checkpoint.dir``. Jobs that
must cut lineage or persist results write below it, never to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that persist data need a shared folder"
        )
    return base.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_folder(spark)}/crashlens/{job}/{run_id or uuid.uuid4().hex}"
