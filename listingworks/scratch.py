"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import logging
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="listingworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    workspace = f"{shared_folder(spark)}/listingworks_{uuid.uuid4().hex}"
    log.info("Working in %s", workspace)
    return workspace


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that later actions see the same rows without recomputing them."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and compute a count or sum in the same pass. The metric is 0 for empty input."""
    observation = Observation()
    checkpointed_df = pin(rows.observe(observation, metric.alias("measure")))
    return checkpointed_df, observation.get["measure"] or 0
