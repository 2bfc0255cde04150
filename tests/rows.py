"""Building small transaction tables by hand for rule tests."""

from __future__ import annotations

import datetime as dt

from txwatch import schemas

T0 = dt.datetime(2024, 1, 1, 0, 0, 0)


def tx_rows(spark, rows):
    """rows: dicts with any of the transaction fields; seq defaults to the
    position, event_time to T0 plus `sec` seconds, card to 'C1'."""
    out = []
    for i, r in enumerate(rows, start=1):
        sec = r.get("sec", i)
        out.append(
            (
                r.get("seq", i),
                r.get("card_id", "C1"),
                r.get("user_id", "U1"),
                r.get("card_limit", 1000.0),
                r.get("latitude", 52.0),
                r.get("longitude", 21.0),
                r.get("transaction_value", 50.0),
                r.get("timestamp", "2024-01-01T00:00:00"),
                T0 + dt.timedelta(seconds=sec),
            )
        )
    return spark.createDataFrame(out, schemas.TRANSACTION)


def amounts(spark, values, **common):
    values = [None if v is None else float(v) for v in values]
    return tx_rows(spark, [dict(common, transaction_value=v) for v in values])


def seqs(df):
    return sorted(r["seq"] for r in df.select("seq").collect())
