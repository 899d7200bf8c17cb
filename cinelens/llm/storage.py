"""Intermediate tables of the operators, written to the shared job folder and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinelens.sources.storage import job_dir


def new_name(df: DataFrame, name: str) -> str:
    """A column name that ``df`` does not have yet; Spark tells names apart without regard to case."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return the reread table.

    Later steps start from these files instead of recomputing the plan, also after losing an executor.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
