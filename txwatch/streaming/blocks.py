"""Block z-score on a stream with batch operators instead of a state function.

Messages of each key (a topic partition, or a card) in arrival order form
blocks of 30; a message fires when, after its block's 10th row, it is more
than `k` running population standard deviations from the block's running
mean. A block may continue across micro-batches.

Each micro-batch is a static DataFrame inside `foreachBatch`:

1. The open block of every key is carried in a small table (one row per key:
   rows held, mean and sum of squared deviations) stored per batch id below
   the output folder.
2. The batch's rows are numbered per key in order with
   `sequence.ordered_by_key`, so a key with a large share of the batch is
   split across tasks like any other hot key.
3. Position = rows carried + number in batch gives the block; running count,
   mean and variance per block come from window aggregates, and the rows of
   the continuing block merge them with the carried figures (Chan et al.'s
   parallel update).
4. Alarms and the new carried table are written under the batch id, so a
   batch replayed after a restart rewrites the same output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txwatch import schemas
from txwatch.functions import columns as C
from txwatch.operators import sequence as S

CARRIED = "key_value string, n long, mean double, m2 double, last long"


def _read_carried(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """What the batch before left open. Fails if that table is missing, since every
    block would start anew without it."""
    if batch_id == 0:
        return None
    return spark.read.schema(CARRIED).parquet(f"{root}/batch_id={batch_id - 1}")


def block_alarms(
    rows: DataFrame,
    carried: DataFrame | None,
    key: str,
    order: str,
    block: int = schemas.BLOCK_SIZE,
    k: float = schemas.ZSCORE_K,
    dedup: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Outliers of one batch and the open blocks to carry to the next.

    `rows` holds the batch's usable rows; `carried` one row per key with the
    open block's rows held (`n`), `mean`, `m2` and the `last` order value
    seen (or None at the start). With `dedup`, rows at or below a key's last
    order value, and copies within the batch, are skipped.
    Returns (rows with `fires`, new carried table)."""
    spark = rows.sparkSession
    if carried is None:
        carried = spark.createDataFrame([], CARRIED)
    carried = carried.select(
        F.col("key_value").alias("_ck"),
        F.col("n").alias("_n0"),
        F.col("mean").alias("_m0"),
        F.col("m2").alias("_q0"),
        F.col("last").alias("_l0"),
    )
    keyed = rows.withColumn("_k", F.col(key).cast("string"))
    keyed = keyed.join(S.broadcast_if_small(carried), keyed["_k"] == carried["_ck"], "left").drop("_ck")
    if dedup:
        keyed = keyed.filter(F.col("_l0").isNull() | (F.col(order) > F.col("_l0")))
    keyed = keyed.fillna({"_n0": 0, "_m0": 0.0, "_q0": 0.0})

    def compute(r, window, pcols):
        pos = F.col("_n0") + F.col(S.POS)
        r = r.withColumn("_block", F.floor((pos - 1) / block)).withColumn(
            "block_row", ((pos - 1) % block + 1).cast("int")
        )
        running = (
            Window.partitionBy(*pcols, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        )
        x = F.col("transaction_value")
        r = r.withColumn("_c", F.count(x).over(running)).withColumn("_a", F.avg(x).over(running)).withColumn(
            "_v", F.var_pop(x).over(running)
        )
        # Rows of the block that continues from earlier batches merge the
        # carried figures; a block that starts in this batch carries nothing.
        cont = F.col("_block") == 0
        n0 = F.when(cont, F.col("_n0")).otherwise(F.lit(0))
        m0 = F.when(cont, F.col("_m0")).otherwise(F.lit(0.0))
        q0 = F.when(cont, F.col("_q0")).otherwise(F.lit(0.0))
        n = n0 + F.col("_c")
        mean = (n0 * m0 + F.col("_c") * F.col("_a")) / n
        m2 = q0 + F.col("_c") * F.col("_v") + (F.col("_a") - m0) ** 2 * n0 * F.col("_c") / n
        return r.withColumn("_held", n).withColumn("running_mean", mean).withColumn("_m2", m2)

    out = S.ordered_by_key(keyed, "_k", order, compute, lookback=block - 1, dedup=dedup)
    std = F.sqrt(F.greatest(F.col("_m2"), F.lit(0.0)) / F.col("_held"))
    out = out.withColumn("running_std", std)
    fires = (
        (F.col("block_row") > F.lit(int(k * k) + 1))
        & (F.col("running_std") > 0)
        & (C.deviation("transaction_value", "running_mean") > F.lit(k) * F.col("running_std"))
    )
    out = out.withColumn("fires", fires)
    # The last row of each key decides what the next batch continues; an
    # aggregate (partial per task) finds it without gathering a key's rows.
    tail = out.groupBy("_k").agg(
        F.max_by(F.struct("block_row", "running_mean", "_m2"), S.POS).alias("_t"),
        F.max(order).alias("_last"),
    )
    full = F.col("_t.block_row") == block
    nxt = tail.select(
        F.col("_k").alias("key_value"),
        F.when(full, F.lit(0)).otherwise(F.col("_t.block_row")).cast("long").alias("n"),
        F.when(full, F.lit(0.0)).otherwise(F.col("_t.running_mean")).alias("mean"),
        F.when(full, F.lit(0.0)).otherwise(F.col("_t._m2")).alias("m2"),
        F.col("_last").cast("long").alias("last"),
    )
    # Keys absent from this batch keep their open block.
    stay = carried.select(
        F.col("_ck").alias("key_value"),
        F.col("_n0").alias("n"),
        F.col("_m0").alias("mean"),
        F.col("_q0").alias("m2"),
        F.col("_l0").alias("last"),
    )
    kept = stay.join(nxt.select("key_value"), "key_value", "left_anti")
    return out, nxt.unionByName(kept)


def start_block_zscore(
    tx: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    out_dir: str,
    checkpoint: str,
    label_col: str = "message",
    trigger: dict | None = None,
    block: int = schemas.BLOCK_SIZE,
    k: float = schemas.ZSCORE_K,
    dedup: bool = False,
) -> StreamingQuery:
    """Block z-score alarms of a stream keyed by `key`, written per batch to
    `out_dir/alarms/batch_id=<id>` with the carried blocks beside them. The
    alarm JSON is the message shape for `label_col="message"` and the typed
    shape for `label_col="anomaly"`."""
    usable = tx.filter(F.col(key).isNotNull() & C.usable_amount("transaction_value"))
    state_root = f"{out_dir}/carried"
    cols = list(columns)

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        carried = _read_carried(spark, state_root, batch_id)
        batch = batch.persist()
        scored, nxt = block_alarms(batch, carried, key, order, block, k, dedup)
        alarms = scored.filter("fires").select(*cols, F.lit(schemas.ZSCORE_OUTLIER).alias(label_col))
        fields = schemas.TYPED_ALARM_FIELDS if label_col == "anomaly" else schemas.MESSAGE_ALARM_FIELDS
        alarms = alarms.withColumn("value", C.encode_json(*fields))
        alarms.write.mode("overwrite").parquet(f"{out_dir}/alarms/batch_id={batch_id}")
        nxt.write.mode("overwrite").parquet(f"{state_root}/batch_id={batch_id}")
        batch.unpersist()

    writer = usable.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
