"""Randomised check of the ordered operator: for random keys (one of them
dominant), random arrival numbers with copies, and tiny part sizes, a
trailing mean and a lag equal a direct pandas computation."""

from __future__ import annotations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from txwatch.operators import sequence as S

SIZE = 4


def brute_force(rows):
    pdf = pd.DataFrame(rows, columns=["k", "seq", "x"]).drop_duplicates("seq").sort_values(["k", "seq"])
    g = pdf.groupby("k")["x"]
    pdf["avg"] = g.transform(lambda s: s.rolling(SIZE, min_periods=1).mean())
    pdf["prev"] = g.shift(1)
    pdf["pos"] = pdf.groupby("k").cumcount() + 1
    return pdf.sort_values("seq").reset_index(drop=True)


@st.composite
def tables(draw):
    n = draw(st.integers(min_value=1, max_value=120))
    seqs = draw(st.lists(st.integers(0, 10_000), min_size=n, max_size=n, unique=True))
    keys = draw(st.lists(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]), min_size=n, max_size=n))
    values = draw(st.lists(st.integers(0, 50).map(float), min_size=n, max_size=n))
    rows = list(zip(keys, seqs, values))
    copies = draw(st.lists(st.sampled_from(rows), max_size=5))
    part_rows = draw(st.integers(min_value=2, max_value=15))
    return rows + copies, part_rows


@settings(max_examples=6, deadline=None)
@given(tables())
def test_ordered_operator_matches_pandas(spark, case):
    rows, part_rows = case
    df = spark.createDataFrame(rows, "k string, seq long, x double")

    def compute(r, w, pcols):
        return r.withColumn("avg", F.avg("x").over(w.rowsBetween(-(SIZE - 1), 0))).withColumn(
            "prev", F.lag("x", 1).over(w)
        )

    got = (
        S.ordered_by_key(df, "k", "seq", compute, lookback=SIZE - 1, part_rows=part_rows)
        .select("k", "seq", "x", "avg", "prev", F.col(S.POS).alias("pos"))
        .toPandas()
        .sort_values("seq")
        .reset_index(drop=True)
    )
    want = brute_force(rows)
    assert list(got["seq"]) == list(want["seq"])
    assert list(got["pos"]) == list(want["pos"])
    assert ((got["avg"] - want["avg"]).abs() < 1e-9).all()
    assert got["prev"].fillna(-1).tolist() == want["prev"].fillna(-1).tolist()
