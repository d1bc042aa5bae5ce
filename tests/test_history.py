"""Past scorecards, stock at the cost of its day, and the daily record of deliveries."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from tables import scale_dir

from supplymart import settings
from supplymart.plans import jobs
from supplymart.plans.model import SupplyChainModel
from supplymart.schemas import TABLES
from supplymart.sources.tables import read_deliveries


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_past_scorecards_equal_those_made_from_what_had_landed(spark, scale):
    source = scale_dir(scale)
    found = {}
    for row in jobs.scorecard_history(spark, source).collect():
        found.setdefault(row.as_of, {})[row.supplier_id] = row
    previous = {}
    for day in settings.HISTORY_DAYS:
        landed = {
            t.name: read_deliveries(spark, source, t.name).where(F.col("_landed_at") < F.lit(f"{day} 00:00:00").cast("timestamp"))
            for t in TABLES
        }
        card = {r.supplier_id: r for r in SupplyChainModel.from_deliveries(landed).kpi_supplier_scorecard.collect()}
        assert {k: tuple(r)[1:-1] for k, r in found.get(day, {}).items()} == {k: tuple(r) for k, r in card.items()}
        for supplier, row in found.get(day, {}).items():
            before = previous.get(supplier)
            expected = None if before is None else round(row.composite_score - before.composite_score, 1)
            assert row.score_change == (None if expected is None else pytest.approx(expected))
        previous = card
    assert previous
