"""Intermediate tables written to the folder that driver and executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from switchboard.session import shared_dir


def stored(df: DataFrame) -> DataFrame:
    """Write df as Parquet into the shared folder and read it back: computed once, and safe when executors are lost."""
    path = f"{shared_dir(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
