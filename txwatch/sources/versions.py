"""Result tables that a later run replaces without touching the earlier one.

Each run writes a new version below the table's folder. Readers take the newest complete
one, so a failed run changes nothing and a reader never sees half a table. Earlier
versions stay until an operator removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_version(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete version, or None before the first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/version-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((str(f.getPath().getParent().toString()) for f in found), default=None)


def replace_table(df: DataFrame, root: str, partition_by: str | None = None) -> DataFrame:
    """Write `df` as the newest version of the table in `root` and read it back.

    With `partition_by`, its last column, each value has its own folder. Rows are dealt so
    that a folder gets few files, and a large one several."""
    path = f"{root}/version-{time.time_ns():020d}"
    if partition_by is None:
        df.write.parquet(path)
    else:
        df.hint("rebalance", F.col(partition_by)).write.partitionBy(partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table in `root`."""
    path = newest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version of a table in {root}")
    return spark.read.parquet(path)
