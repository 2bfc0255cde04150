"""Block z-score: running statistics over consecutive blocks of 30 transactions.

Transactions are numbered 1, 2, ... in arrival order, either across all cards
(a global order) or within each card, and cut into blocks of 30. Within a
block, the running count, mean and population standard deviation include the
current row. A row is an outlier when it is more than `k` deviations from the
running mean, in either direction, once more than `k**2 + 1` rows are held:
by Samuelson's inequality no z-score among n values exceeds sqrt(n - 1), so
earlier rows cannot fire and the explicit bound keeps rounding from deciding.

Positions come from `sequence.ordered_by_key`; a block's rows are at most 29
positions apart, so each block's statistics are one window partitioned by
(key, part, block) inside the same exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txwatch import schemas
from txwatch.functions import columns as C
from txwatch.operators import sequence as S
from txwatch.sources.tables import rule_input


def _block_stats(block: int):
    def compute(rows: DataFrame, window, pcols: list) -> DataFrame:
        rows = rows.withColumn("block", F.floor((F.col(S.POS) - 1) / block).cast("long")).withColumn(
            "block_row", ((F.col(S.POS) - 1) % block + 1).cast("int")
        )
        running = (
            Window.partitionBy(*pcols, "block")
            .orderBy("seq")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        amount = F.col("transaction_value")
        return rows.withColumn("running_mean", F.avg(amount).over(running)).withColumn(
            "running_std", F.stddev_pop(amount).over(running)
        )

    return compute


def block_running_stats(
    events: DataFrame,
    block: int = schemas.BLOCK_SIZE,
    by: str | None = None,
    part_rows: int | None = None,
) -> DataFrame:
    """Per transaction: its block, position in the block and the block's
    running mean and population standard deviation up to it.

    `by=None` numbers all transactions together in seq order; `by="card_id"`
    numbers each card's transactions separately."""
    return S.ordered_by_key(
        rule_input(events), by, "seq", _block_stats(block), lookback=block - 1, part_rows=part_rows
    ).drop(S.POS)


def _outlier(k: float) -> F.Column:
    dev = C.deviation("transaction_value", "running_mean")
    return (
        (F.col("block_row") > F.lit(int(k * k) + 1))
        & (F.col("running_std") > 0)
        & (dev > F.lit(k) * F.col("running_std"))
    )


def zscore_outliers(
    events: DataFrame,
    block: int = schemas.BLOCK_SIZE,
    k: float = schemas.ZSCORE_K,
    by: str | None = None,
    part_rows: int | None = None,
) -> DataFrame:
    """Transactions more than `k` running deviations from their block's running mean."""
    stats = block_running_stats(events, block, by, part_rows)
    hits = stats.filter(_outlier(k))
    return hits.select(*schemas.TRANSACTION_COLUMNS, F.lit(schemas.ZSCORE_OUTLIER).alias("anomaly"))


def partition_outliers(
    rows: DataFrame,
    by: str,
    block: int = schemas.BLOCK_SIZE,
    k: float = schemas.ZSCORE_K,
    part_rows: int | None = None,
) -> DataFrame:
    """Outliers in blocks of the rows that share `by`, such as a topic partition. Rows
    without a card count too."""
    usable = rows.filter(C.usable_amount("transaction_value"))
    stats = S.ordered_by_key(usable, by, "seq", _block_stats(block), lookback=block - 1, part_rows=part_rows)
    hits = stats.filter(_outlier(k))
    return hits.select(*schemas.TRANSACTION_COLUMNS, F.lit(schemas.ZSCORE_OUTLIER).alias("anomaly"))


def amount_deviation(
    events: DataFrame, block: int = schemas.BLOCK_SIZE, part_rows: int | None = None
) -> DataFrame:
    """Distance of each amount from its global block's running mean, in
    amount units and in running standard deviations (null when that is 0)."""
    stats = block_running_stats(events, block, None, part_rows)
    dev = C.deviation("transaction_value", "running_mean")
    z = F.when(F.col("running_std") != 0, dev / F.col("running_std"))
    return stats.select("seq", dev.alias("deviation"), z.alias("z"))
