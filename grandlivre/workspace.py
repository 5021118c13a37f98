"""Working storage that outlives any executor: the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the shared working folder. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="grandlivre-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, job_name: str, folder: str | None = None) -> str:
    """Return ``folder`` if given, otherwise a unique output path under the shared folder."""
    return folder or f"{shared_folder(spark)}/grandlivre/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` by writing to Parquet and reading back, for iterative algorithms.

    A checkpoint retains the optimizer's size estimate, which every join multiplies until planning
    takes longer than execution. A written table reports its actual size.
    """
    spark = rows.sparkSession
    path = output_folder(spark, "pass")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
