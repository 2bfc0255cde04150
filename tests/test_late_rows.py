"""Rows that arrive after a newer row of their card leave a record. All rows are made up."""

from __future__ import annotations

import pytest

from tests.rows import tx_rows
from txwatch import schemas
from txwatch.streaming import detectors as D
from txwatch.streaming import jobs as J

RULES = {
    "rules": lambda s, keep: D.card_rules(s, keep_skipped=keep),
    "blocks": lambda s, keep: D.block_zscore(s, "card_id", keep_skipped=keep),
}


@pytest.mark.parametrize("rule", RULES)
@pytest.mark.parametrize("keep", [True, False])
def test_skipped_rows_come_out_without_label(spark, tmp_path, rule, keep):
    batches = [
        [{"seq": 1}, {"seq": 5}, {"seq": 4}],
        [{"seq": 5}, {"seq": 3}, {"seq": 6}, {"seq": 2, "card_id": "C2"}],  # a copy, a late row, two new ones
        [{"seq": 3}, {"seq": 2}, {"seq": 1, "card_id": "C2"}],  # a copy of the late row, two late rows
    ]
    folder, out = str(tmp_path / "in"), J.StreamOutput(str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    for rows in batches:
        tx_rows(spark, rows).write.mode("append").parquet(folder)
        stream = J.table_stream(spark, folder, schemas.TRANSACTION)
        J.finish(J.to_files(J.typed_alarm_json(RULES[rule](stream, keep)), out))
    table = spark.read.schema("seq long, card_id string, anomaly string, value string").parquet(out.path)
    got = sorted(map(tuple, table.filter("anomaly is null").collect()))
    assert got == ([(1, "C2", None, None), (2, "C1", None, None), (3, "C1", None, None)] if keep else [])
