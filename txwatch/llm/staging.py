"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.session import scratch_path

BROADCAST_ROWS = 200_000
_made: ContextVar[list[str] | None] = ContextVar("tables made by the running operator", default=None)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet below `spark.checkpoint.dir` and read it back.

    Cuts the lineage: a lost executor costs a reread of files that every other
    executor can reach, not a recomputation. Within a `tidy` operator the table lives
    until the operator ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    made = _made.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def tidy(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Stage an operator's result, then remove the tables that it staged on the way."""

    @wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        own: list[str] = []
        token = _made.set(own)
        try:
            result = operator(*args, **kwargs)
            _made.reset(token)
            token = None
            return staged(result, operator.__name__)
        finally:
            if token is not None:
                _made.reset(token)
            for path in own:
                _remove(SparkSession.active(), path)

    return run


def small_or_shuffled(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a narrow table for broadcast if it has at most `max_rows` rows; beyond
    that it stays as it is and joins by shuffle. Counts at most one row more."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
