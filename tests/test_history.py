"""Clean history, registry repair and card blocking by hand-worked cases.

All transactions and registry rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tests.rows import T0, seqs, tx_rows
from txwatch import schemas
from txwatch.operators import history, rules
from txwatch.plans import queries
from txwatch.session import JOBS_DIR_CONF
from txwatch.sources import registry, versions
from txwatch.sources.tables import card_events, card_holders

CARD, OTHER = "AAAAAAAAA1", "AAAAAAAAA2"


def users(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.REGISTRY)


def test_ids_lose_outer_space_of_any_kind_and_case(spark):
    odd = [" aaaaaaaaa1\n", " AaAaAaAaA1\t ", "AAAA AAAA1", "ÄAAAAAAAA1", "AAAAAAAAA12", "", None]
    events = tx_rows(spark, [{"card_id": c, "user_id": None, "transaction_value": 1.005} for c in odd])
    events = events.union(events)
    cards = registry.flatten_registry(users(spark, ("U2", [(CARD, 1)], None, None), ("U1", [(CARD, 1)], None, None)))
    clean = history.clean_history(events, cards)
    assert [(r.seq, r.card_id, r.user_id) for r in clean.orderBy("seq").collect()] == [(1, CARD, "U1"), (2, CARD, "U1")]
    assert seqs(history.quarantined(events)) == [3, 4, 5, 6, 7]


def test_usable_and_quarantined_rows_add_up_and_cleaning_twice_changes_nothing(spark, tables):
    events = card_events(spark, tables["odd"])
    cards = registry.flatten_registry(card_holders(spark, tables["odd"]))
    clean = history.clean_history(events, cards).cache()
    left_out = history.quarantined(events)
    assert left_out.count() > 0
    assert clean.count() + left_out.count() == events.select("seq").distinct().count()
    again = history.clean_history(clean.drop("event_date"), cards)
    assert clean.exceptAll(again).count() == again.exceptAll(clean).count() == 0


def test_rerun_gives_one_clean_table_by_date(spark, tables, tmp_path):
    spark.conf.set(JOBS_DIR_CONF, str(tmp_path))
    try:
        first = queries.clean_history(spark, tables["sf0.001"]).count()
        queries.clean_history(spark, tables["sf0.001"])
        root = f"{tmp_path}/clean-history/transactions"
        assert versions.current_table(spark, root).count() == first
        assert "/event_date=" in versions.current_table(spark, root).inputFiles()[0]
    finally:
        spark.conf.unset(JOBS_DIR_CONF)


def test_registry_gets_back_cards_limits_and_homes(spark):
    nan = float("nan")
    events = tx_rows(
        spark,
        [
            {"card_id": CARD, "card_limit": 7.0, "latitude": 1.0},
            {"card_id": CARD, "card_limit": 9.0, "latitude": 2.0},
            {"card_id": CARD, "card_limit": nan, "latitude": nan},
            {"card_id": OTHER, "user_id": "U9", "latitude": 1.0},
            {"card_id": OTHER, "user_id": "U1", "latitude": 2.0},
            {"card_id": OTHER, "user_id": None, "latitude": nan},
            {"card_id": "NOBODYS001", "user_id": None},
            {"card_id": "NEWCOMER01", "user_id": "U3", "latitude": 5.0},
        ],
    )
    known = users(spark, ("U1", [(CARD, None)], nan, 3.0), ("U2", [], 4.0, 4.0), ("U4", [("UNUSED0001", None)], None, 4.0))
    repaired = history.repair_registry(events, known).cache()
    got = {r.user_id: ([tuple(c) for c in r.cards], r.latitude, r.longitude) for r in repaired.collect()}
    assert got == {
        "U1": ([(CARD, 9), (OTHER, 1000)], 2.0, 21.0),  # two charges at each place, the later one wins
        "U2": ([], 4.0, 4.0),
        "U3": ([("NEWCOMER01", 1000)], 5.0, 21.0),
        "U4": ([("UNUSED0001", None)], None, 4.0),
    }
    again = history.repair_registry(events, repaired)
    assert again.exceptAll(repaired).count() == repaired.exceptAll(again).count() == 0
    assert history.repair_registry(events.limit(0), known).count() == 3


def test_block_ends_after_an_hour_whatever_happens_during_it(spark):
    # Minutes of the charges; those at 1, 30, 61 and 200 raise an alarm.
    minutes = [0, 1, 1, 30, 60, 61, 62, 121, 200]
    events = tx_rows(spark, [{"sec": 60 * m, "transaction_value": 10.0} for m in minutes])
    events = events.union(tx_rows(spark, [{"seq": 99, "card_id": "C2", "sec": 120}]))
    alarms = rules.tag_alarm(events.filter("seq in (2, 4, 6, 9)"), schemas.LOCATION_CHANGE)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    try:
        got = history.simulate_card_blocking(events, alarms.union(alarms)).orderBy("blocked_from").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

    def at(minute):
        return T0 + dt.timedelta(minutes=minute)

    assert [tuple(r) for r in got] == [
        ("C1", at(1), at(61), 2, 20.0, 1),
        ("C1", at(61), at(121), 1, 10.0, 0),
        ("C1", at(200), at(260), 0, 0.0, 0),
    ]


def test_limit_breach_blocks_a_minute_after_its_window(spark):
    events = tx_rows(spark, [{"sec": s} for s in (10, 359, 361)])
    alarms = rules.tag_alarm(events.filter("seq = 1"), schemas.LIMIT_BREACH)
    (block,) = history.simulate_card_blocking(events, alarms).collect()
    assert (block.blocked_from, block.refused, block.refused_suspicious) == (T0 + dt.timedelta(minutes=6), 1, 0)
    assert history.simulate_card_blocking(events, alarms.limit(0)).count() == 0


def test_a_refused_charge_counts_once_and_unusable_ones_never(spark):
    rows = [{"sec": 0}, {"sec": 60}, {"sec": 120, "card_id": None}, {"sec": 180, "transaction_value": None}, {"sec": 240, "transaction_value": float("nan")}]
    events = tx_rows(spark, rows)
    alarms = rules.tag_alarm(events.filter("seq <= 2"), schemas.LOCATION_CHANGE)
    (block,) = history.simulate_card_blocking(events.union(events), alarms.union(alarms)).collect()
    assert (block.refused, block.refused_amount, block.refused_suspicious) == (1, 50.0, 1)
