"""Price levels that sources state, against reference SQL and on made-up responses."""

from __future__ import annotations

import pytest

from farelake.operators.payloads.price_levels import PRICE_LEVELS_SQL, price_levels
from farelake.sources.tables import read_table
from tests.compare import assert_same_bag
from tests.test_response_rules import _payloads


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_levels_equal_reference_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert assert_same_bag(price_levels(read_table(spark, root, "payloads")), root, PRICE_LEVELS_SQL) > 0


@pytest.mark.parametrize(
    ("site", "bodies", "levels"),
    [
        ("serpapi", [{"price_insights": {"price_level": "low"}}, {"price_insights": {"price_level": "high"}}], [("low", 1)]),
        ("searchapi", [{}, {"price_insights": {"price_level": "high"}}], []),
        ("apify_google", [[{"priceLevel": "low"}, {"priceLevel": None}, {"priceLevel": 3}, "x"], [{"priceLevel": "low"}]], [("low", 2)]),
        (
            "flightpowers",
            [[{"total_price_as_number": n, "price_range_in_relation_to_other_periods": "typical"} for n in (5, 5.5, "5", None)]],
            [("typical", 2)],
        ),
    ],
)
def test_mentions(spark, site, bodies, levels):
    found = price_levels(_payloads(spark, site, *bodies)).collect()
    assert [(r["price_level"], r["mentions"]) for r in found] == levels
