"""Shared checkpoint storage for intermediate data that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chartsift.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made the session's checkpoint folder.

    Where nothing is set, a session on one machine gets a temporary folder that goes away with the
    process. A cluster session is refused, since its executors would not see that folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="chartsift-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = Path(temp_dir).as_uri()
    if not f"{current_dir}/".startswith(f"{Folder(spark, checkpoint_dir).uri}/"):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_work_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named folder under the checkpoint directory."""
    return Folder(spark, ensure_checkpoint_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, preserving its partitions."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
