"""Where the operators keep intermediate tables: new folders under the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder name nobody has used yet, on storage that every executor reaches."""
    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:16]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: later steps start from those files,
    so the loss of an executor never repeats the work before them, and the optimiser knows the
    table's true size."""
    path = f"{new_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no such column in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
