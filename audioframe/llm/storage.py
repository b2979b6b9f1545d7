"""Intermediate results written as tables in the run's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from audioframe.tables import shared_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    It cuts the lineage like a checkpoint, survives lost executors, and later
    steps read only the columns they need.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
