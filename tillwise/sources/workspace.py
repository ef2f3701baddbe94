"""The shared working directory for checkpoints and for output that has no explicit path."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

from tillwise.session import is_local
from tillwise.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def resolve_work_dir(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``; afterwards ``DataFrame.checkpoint`` is ready to use.

    Only a local session may leave the setting out. It gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    work_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or checkpoint_dir
        or _create_local_temp_dir(spark)
    )
    if (
        checkpoint_dir is None
        or urlparse(work_dir).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(work_dir)
    return Location(spark, work_dir)


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Location:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the working directory."""
    if output_dir is not None:
        return Location(spark, str(output_dir))
    return resolve_work_dir(spark) / f"{job_name}-{uuid.uuid4().hex}"


def _create_local_temp_dir(spark: SparkSession) -> str:
    if not is_local(spark):
        raise RuntimeError(
            f"on a cluster, set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    tmp_dir = tempfile.mkdtemp(prefix="tillwise-")
    atexit.register(shutil.rmtree, tmp_dir, ignore_errors=True)
    return tmp_dir
