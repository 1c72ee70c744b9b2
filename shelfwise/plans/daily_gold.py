"""Gold tables kept current by taking up each day's newly landed sales files.

Counts, sums and latest times of separate events add up, so a day's purchases are aggregated
alone and merged into the parts of each stored table that they touch. The purchases taken up
so far are stored too: they tell re-sent events, and the other products of an order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.calendar import day
from shelfwise.operators import cleaning, marts
from shelfwise.plans.medallion import Medallion
from shelfwise.sources.keyed import KeyedTable
from shelfwise.sources.landing import landed_path
from shelfwise.sources.tables import TableStore, input_state

KEYS = {
    "user_product_interactions": ["CustomerID", "ProductID"],
    "user_category_preferences": ["CustomerID", "Category"],
    "frequently_bought_together": ["ProductID_A", "ProductID_B"],
}
EARLIER = "0-earlier"  # the step that takes up everything before the first day; sorts before all dates
CHANGES = "landing_date date, gold_table string, added_rows bigint, changed_rows bigint, total_rows bigint"


class DailyGold:
    """The stored tables and the steps that keep them current. One step is one landing date."""

    def __init__(self, m: Medallion, first_day: date):
        self.m = m
        self.first_day = first_day
        # Purchases get their category from the catalogue, so another catalogue starts anew.
        catalogue = input_state(m.spark, [landed_path(m.spark, m.source_dir, "catalog_feed")])
        self.store = TableStore(m.spark, f"{m.store.root}/daily-gold/{first_day}-{catalogue[:12]}")
        self.tables = {name: KeyedTable(self.store, name, keys) for name, keys in KEYS.items()}

    def run(self) -> DataFrame:
        """Carry out every step that has no counts yet, in order; the counts of all landing dates."""
        landed = F.to_date("landed_at")
        days = [row[0] for row in self.m.raw.shop_events.filter(landed >= day(self.first_day)).select(landed).distinct().collect()]
        for step in [EARLIER, *map(str, sorted(days))]:
            if self.store.location(f"changes/{step}") is None:
                self._take_up(step)
        counts = [self.store.read(f"changes/{d}") for d in days]
        return reduce(DataFrame.unionByName, counts) if counts else self.m.spark.createDataFrame([], CHANGES)

    def _landed(self, step: str) -> DataFrame:
        """The events of one step; bounds on landed_at let the reader skip other files."""
        events, landed_at = self.m.raw.shop_events, F.col("landed_at")
        if step == EARLIER:
            return events.filter(landed_at < day(self.first_day).cast("timestamp_ntz"))
        start = day(date.fromisoformat(step))
        return events.filter((landed_at >= start.cast("timestamp_ntz")) & (landed_at < F.date_add(start, 1).cast("timestamp_ntz")))

    def _earlier_purchases(self, step: str) -> DataFrame | None:
        done = [self.store.location(f"purchases/{name}") for name in self.store.names("purchases") if name < step]
        return self.m.spark.read.parquet(*done) if done else None

    def _take_up(self, step: str) -> None:
        """Merge one step's events. The counts are written last; a stopped step is repeated from the tables before it."""
        earlier = self._earlier_purchases(step)
        bought = cleaning.dedup_sales(marts.purchases(cleaning.clean_sales(self._landed(step))))
        if earlier is not None:
            bought = marts.without_known_events(bought, earlier)
        categories = self.m.silver_products.select("ProductID", "Category")
        bought = self.store.overwrite(f"purchases/{step}", bought.drop("Category").join(categories, "ProductID", "left").select(
            *cleaning.SALES_KEY, "CustomerID", "Quantity", "Category"))
        news = {
            "user_product_interactions": marts.user_product_interactions(bought),
            "user_category_preferences": marts.user_category_preferences(bought),
            "frequently_bought_together": marts.newly_bought_together(bought, earlier),
        }

        def merge(name: str) -> tuple:
            table = self.tables[name]
            before = table.read(step).count() if table.parts(step) else 0
            after = table.merge(news[name], lambda old, new: marts.add_up(old, new, KEYS[name]), step).count()
            # A new purchase raises a count of its row, so every merged row is either added or changed.
            merged = self.store.read(f"{name}_updates").count()
            return (None if step == EARLIER else date.fromisoformat(step)), name, after - before, merged - (after - before), after

        with ThreadPoolExecutor(len(KEYS)) as tables:
            counts = list(tables.map(merge, KEYS))
        self.store.overwrite(f"changes/{step}", self.m.spark.createDataFrame(counts, CHANGES).coalesce(1))


def take_up_landed_sales(spark: SparkSession, source_dir: str, first_day: date = date(2026, 1, 6)) -> DataFrame:
    """Bring the stored gold tables up to the last landed file; added, changed and total rows per landing date and table.

    The first step takes up all that landed before `first_day`, each further one a landing
    date. Run it when a date's files are complete: steps already taken are not repeated.
    """
    return DailyGold(Medallion(spark, source_dir), first_day).run()
