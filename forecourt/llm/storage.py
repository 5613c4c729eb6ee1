"""Intermediate tables in the shared folder that all executors can read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from forecourt.session import checkpoint_dir, scratch_path


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder and read from it.

    Later jobs start from the files, so a lost executor costs no recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, name: str) -> DataFrame:
    """Like ``stored``, but as a compressed Parquet table: for large results of
    which later steps read some columns only."""
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
