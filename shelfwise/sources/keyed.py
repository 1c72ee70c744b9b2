"""Tables with one row per key, of which a change rewrites only the parts it touches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.tables import TableStore, folder_names, require_keys, upsert

ROWS_PER_PART = 1_000_000
LEAST_PARTS = 16
WHOLE = "-whole"


class KeyedTable:
    """A keyed table of a `TableStore`, split into parts by a hash of its key.

    Every change adds a layer: a stored table that holds the touched parts in full. The
    table is the newest complete copy of each part, so a failed change leaves it as it was.
    The first rows decide the number of parts.
    """

    def __init__(self, store: TableStore, name: str, keys: list[str]):
        self.store = store
        self.name = name
        self.keys = keys

    def parts(self, before: str | None = None) -> dict[str, str]:
        """The folder of each part, without the layers from `before` on."""
        found: dict[str, str] = {}
        for layer in self.store.names(self.name):
            folder = self.store.location(f"{self.name}/{layer}") if before is None or layer < before else None
            if folder and layer.endswith(WHOLE):
                found = {}
            if folder:
                found |= {part: f"{folder}/{part}" for part in folder_names(self.store.spark, folder) if part.startswith("part=")}
        return found

    def read(self, before: str | None = None) -> DataFrame:
        """All rows; for a table without any, the columns of its last change."""
        return self._read(list(self.parts(before).values()))

    def _read(self, folders: list[str]) -> DataFrame:
        return self.store.spark.read.parquet(*folders) if folders else self._updates().limit(0)

    def _updates(self) -> DataFrame:
        return self.store.read(f"{self.name}_updates")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Start the table anew with `rows` and return it."""
        return self._add_layer(rows, {}, f"{self._next_layer()}{WHOLE}", None)

    def upsert(self, rows: DataFrame) -> DataFrame:
        """Replace the rows whose key is in `rows`, add the new keys, and return the whole table."""
        return self.merge(rows, lambda current, updates: upsert(current, updates, self.keys))

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], layer: str | None = None) -> DataFrame:
        """Put `combine(current rows, new rows)` in place of every part that holds a key of `rows`.

        A caller may name the layer. Merging into a layer again builds on the ones before it by
        name, so a step that was stopped can be repeated without counting its rows twice.
        """
        return self._add_layer(rows, self.parts(layer), layer or self._next_layer(), combine)

    def _next_layer(self) -> str:
        return f"{len(self.store.names(self.name)) + 1:09d}"

    def _add_layer(self, rows: DataFrame, parts: dict[str, str], layer: str, combine) -> DataFrame:
        updates = self.store.overwrite(f"{self.name}_updates", rows)
        require_keys(updates, self.keys, self.name)
        count = int(next(iter(parts)).rsplit("-", 1)[1]) if parts else max(LEAST_PARTS, updates.count() // ROWS_PER_PART)
        part = self._part(count)
        touched = [f"part={row[0]}" for row in updates.select(part).distinct().collect()]
        current = [parts[name] for name in touched if name in parts]
        merged = combine(self._read(current), updates) if current else updates
        self.store.write(f"{self.name}/{layer}", merged.withColumn("part", part).hint("rebalance", "part"), ["part"])
        return self.read()

    def _part(self, count: int) -> Column:
        """Which of `count` parts a row belongs to, as text that names both numbers."""
        return F.concat_ws("-", F.pmod(F.xxhash64(*self.keys), F.lit(count)), F.lit(count))
