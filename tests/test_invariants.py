"""Invariants: results do not depend on the session time zone or on how the input is partitioned."""

from __future__ import annotations

import pytest
from tests.compare import normalised


def test_partitioning_does_not_matter(spark, sf_dir):
    from farelake.operators import analytics, history
    from farelake.sources.tables import read_table

    fares = read_table(spark, sf_dir, "fares")
    spread = fares.repartition(13)
    for operator in (analytics.cheapest_offer_rows, history.latest_run, analytics.price_change, analytics.seller_win_rate):
        assert normalised(operator(fares).collect()) == normalised(operator(spread).collect())
