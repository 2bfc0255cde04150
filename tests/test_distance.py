"""Distance from home by hand-worked places. All rows are made up for the test."""

import math

from tests.rows import tx_rows
from txwatch.operators.enrich import away_from_home_by_distance

CARDS = "user_id string, home_latitude double, home_longitude double, card_id string, available_limit long"


def test_noise_is_home_and_unknown_places_stay(spark):
    homes = {"A": (52.0, 21.0), "B": (0.0, 180.0), "C": (None, None)}
    cards = spark.createDataFrame([("U", *home, card, 1) for card, home in homes.items()], CARDS)
    places = [
        ("A", 52.0, 21.0), ("A", 52.0 + 1e-9, 21.0), ("A", 53.0, 21.0), ("A", None, 21.0), ("A", math.inf, 21.0),
        ("A", math.nan, 21.0), ("B", 0.0, -180.0), ("B", 0.0, 0.0), ("C", None, None), ("C", 1.0, 1.0), ("D", 1.0, 1.0),
    ]
    events = tx_rows(spark, [{"card_id": c, "latitude": a, "longitude": b} for c, a, b in places])
    got = {r["seq"]: r["distance_km"] for r in away_from_home_by_distance(events, cards).collect()}
    assert got.keys() == {3, 4, 5, 6, 8, 10}
    assert all(got[seq] is None for seq in (4, 5, 6, 10))
    assert math.isclose(got[3], 6371 * math.pi / 180) and math.isclose(got[8], 6371 * math.pi)
