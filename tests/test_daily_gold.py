"""Gold tables that take up landed files day by day hold what a full build gives."""

from datetime import date

import pytest

from shelfwise.plans import daily_gold
from shelfwise.plans.medallion import Medallion
from shelfwise.sources.keyed import KeyedTable

FIRST_DAY = date(2026, 1, 5)


def test_a_stopped_refresh_goes_on_and_equals_a_full_build(spark, small_dir, monkeypatch):
    m = Medallion(spark, small_dir)
    merge = KeyedTable.merge

    def stops_at_baskets(table, rows, combine, layer=None):
        if table.name == "frequently_bought_together" and layer > "2026-01-06":
            raise RuntimeError("stopped")
        return merge(table, rows, combine, layer)

    monkeypatch.setattr(KeyedTable, "merge", stops_at_baskets)
    with pytest.raises(RuntimeError, match="stopped"):
        daily_gold.take_up_landed_sales(spark, small_dir, FIRST_DAY)
    monkeypatch.setattr(KeyedTable, "merge", merge)
    counts = sorted(daily_gold.take_up_landed_sales(spark, small_dir, FIRST_DAY).collect())

    gold = daily_gold.DailyGold(m, FIRST_DAY)
    for name, table in gold.tables.items():
        stored, built = table.read(), getattr(m, name)
        assert stored.columns == built.columns and stored.count() > 0
        assert stored.exceptAll(built).count() == built.exceptAll(stored).count() == 0
        assert stored.count() == max(row for row in counts if row["gold_table"] == name)["total_rows"]

    monkeypatch.setattr(daily_gold.DailyGold, "_take_up", None)  # nothing is left to take up
    assert sorted(daily_gold.take_up_landed_sales(spark, small_dir, FIRST_DAY).collect()) == counts
