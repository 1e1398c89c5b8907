"""Input tables and intermediate tables of the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kipimo.session import checkpoint_dir


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own in the shared checkpoint folder, for files of this run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then depend on files that every executor can read, not on
    shuffle data that is lost with an executor, and don't compute it twice.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(doc_id: Column, parts: int) -> Column:
    """The fold of a document: CRC-32 of its id, written in decimal, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
