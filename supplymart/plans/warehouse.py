"""A folder of Parquet tables in two layers: raw (landed) and marts.

A raw table is a log of landed batches.  Landing writes only the batch, reduced
to one row per key, and commits it to the table's versions; reading reduces the
log to current rows.  Whole deliveries and partial ones (patches) are separate
folders of the log: a patch keeps the stamp and the place of the delivery that
supplied each column, so late ones find their place in any order and batching.
Batches of similar size are merged into one, so a table has few folders, and a
row is written again only as often as the table grows by some factor.

Marts are written to new folders, and all marts of a build are published by one
commit.  See ``plans.versions`` for what a killed run leaves behind.
"""

from __future__ import annotations

import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from supplymart.operators.current import (
    PLACE,
    latest_rows,
    merged_patches,
    partial_patches,
    patch_schema,
    patched,
    rows_of_patches,
    supplies_all,
    whole_rows,
)
from supplymart.plans.versions import Versions
from supplymart.schemas import SPECS, TABLES

#: So many batches of one size class are merged; a class spans sizes up to so many times its smallest.
MERGED_BATCHES = 4
SIZE_CLASS = 4


@dataclass(frozen=True)
class Batch:
    """A folder of a raw table's log: ``rows``, ``patches`` or a table kept along with the log."""

    kind: str
    folder: str
    rows: int

    @property
    def size_class(self) -> int:
        size, found = self.rows, 0
        while size >= SIZE_CLASS:
            size, found = size // SIZE_CLASS, found + 1
        return found


@dataclass(frozen=True)
class Landing:
    """What a landing did: the deliveries in its batch, and how many keys they have."""

    delivered: int
    keys: int


class Warehouse:
    """Parquet tables under ``root``: ``root/raw/<table>`` and ``root/marts``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # --- raw tables ---------------------------------------------------------------

    def _table(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def _versions(self, folder: str) -> Versions:
        return Versions(self.spark, f"{folder}/_versions")

    def batches(self, table: str) -> list[Batch] | None:
        """The log of a raw table; ``None`` if there is no such table."""
        _, content = self._versions(self._table(table)).latest()
        return None if content is None else [Batch(**b) for b in content["batches"]]

    def _commit(self, table: str, new: list[Batch], merged: tuple[Batch, ...] = ()) -> None:
        """Add batches to a table's log, in place of those merged into them."""

        def change(content: dict | None) -> dict:
            log = content["batches"] if content else []
            gone = [asdict(b) for b in merged]
            if not all(b in log for b in gone):
                return content  # another run has merged them already
            return {"batches": [b for b in log if b not in gone] + [asdict(b) for b in new]}

        self._versions(self._table(table)).update(change)

    def write_batch(self, table: str, kind: str, rows: DataFrame) -> Batch:
        """Write a batch of a table's log without committing it; its size comes from the files' footers."""
        folder = f"{self._table(table)}/{kind}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        return Batch(kind, folder, self.spark.read.schema(rows.schema).parquet(folder).count())

    def read_batches(self, table: str, batches: list[Batch]) -> DataFrame:
        """All rows or patches of some batches of one kind, as they were written."""
        spec = SPECS[table]
        schema = spec.landed_schema() if batches[0].kind == "rows" else patch_schema(spec)
        return self.spark.read.schema(schema).parquet(*[b.folder for b in batches])

    def _reduced(self, table: str, batches: list[Batch]) -> DataFrame:
        """The rows or patches of some batches, one per key."""
        found = self.read_batches(table, batches)
        if len(batches) == 1:
            return found
        return latest_rows(found, SPECS[table].key) if batches[0].kind == "rows" else merged_patches(found, SPECS[table])

    def _current(self, table: str, log: list[Batch]) -> DataFrame:
        rows = [b for b in log if b.kind == "rows"]
        patches = [b for b in log if b.kind == "patches"]
        if not patches:
            return self._reduced(table, rows) if rows else self.spark.createDataFrame([], SPECS[table].landed_schema())
        changes = self._reduced(table, patches)
        return patched(self._reduced(table, rows), changes, SPECS[table]) if rows else rows_of_patches(changes, SPECS[table])

    def create_raw_tables(self) -> DataFrame:
        """Create the nine keyed raw tables (business columns plus ``_landed_at``) where missing.

        Safe to repeat: existing tables and their rows are left as they are.
        Returns one row per table with its location, key and column count.
        """
        for t in TABLES:
            self._versions(self._table(t.name)).update(lambda content: content or {"batches": []})
        rows = [(t.name, self._table(t.name), ",".join(t.key), len(t.columns) + 1) for t in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, location string, key string, columns int")

    def land(self, table: str, deliveries: DataFrame) -> DataFrame:
        """Upsert a batch of deliveries into the raw table and return the table.

        Per key and column the latest delivery that supplies the column wins.
        Landing the same rows again leaves the table's rows unchanged; a null key
        or an unknown column fails the batch before anything is committed.  A
        missing raw table is created by the first landing.
        """
        self.append(table, deliveries)
        return self.read("raw", table)

    def append(self, table: str, deliveries: DataFrame) -> Landing:
        """Land a batch, whole deliveries or partial ones.

        Only the batch itself is written, and its deliveries are counted on the way.
        """
        batch, landing = self.write_deliveries(table, deliveries)
        self.commit_batch(table, batch)
        return landing

    def write_deliveries(self, table: str, deliveries: DataFrame) -> tuple[Batch, Landing]:
        """Write a batch of deliveries, reduced to one row or patch per key, without committing it."""
        spec = SPECS[table]
        seen = Observation()
        counted = deliveries.observe(seen, F.count(F.lit(1)).alias("delivered"))
        if supplies_all(deliveries, spec):
            batch = self.write_batch(table, "rows", latest_rows(whole_rows(counted, spec), spec.key).drop(PLACE))
        else:
            batch = self.write_batch(table, "patches", partial_patches(counted, spec))
        # A plan whose result is empty may leave the count out.
        return batch, Landing(seen.get["delivered"] if batch.rows else deliveries.count(), batch.rows)

    def append_patches(self, table: str, patches: DataFrame) -> Landing:
        """Land change records as ``sources.patches`` parses them; see ``append``."""
        seen = Observation()
        counted = patches.observe(seen, F.count(F.lit(1)).alias("delivered"))
        batch = self.write_batch(table, "patches", merged_patches(counted, SPECS[table]))
        self.commit_batch(table, batch)
        return Landing(seen.get["delivered"] if batch.rows else patches.count(), batch.rows)

    def commit_batch(self, table: str, batch: Batch, *along: Batch) -> None:
        """Commit a written batch together with the batches ``along``, which are kept along with the log."""
        old = () if along else tuple(b for b in self.batches(table) or () if b.kind not in ("rows", "patches"))
        # What is kept along with the log doesn't hold this batch, so it is made anew when it is needed next.
        self._commit(table, [batch, *along], old)
        self.merge_batches(table)

    def merge_batches(self, table: str) -> None:
        """Merge the latest batches while there are several of the same size class."""
        for kind in ("rows", "patches"):
            while True:
                log = [b for b in self.batches(table) if b.kind == kind]
                alike = tuple(b for b in log if b.size_class == log[-1].size_class)
                if len(alike) < MERGED_BATCHES:
                    break
                self._commit(table, [self.write_batch(table, kind, self._reduced(table, list(alike)))], alike)

    def row_count(self, table: str) -> int:
        """How many current rows a raw table has; a log of a single batch is not read for it."""
        log = [b for b in self.batches(table) if b.kind in ("rows", "patches")]
        return log[0].rows if len(log) == 1 else self._current(table, log).count()

    def stored_rows(self, table: str) -> str:
        """A folder with exactly the current rows of a raw table, for readers that know only Parquet."""
        log = [b for b in self.batches(table) if b.kind in ("rows", "patches")]
        if len(log) == 1 and log[0].kind == "rows":
            return log[0].folder
        return self.write_batch(table, "current", self._current(table, log)).folder

    # --- both layers ----------------------------------------------------------------

    def read(self, layer: str, name: str) -> DataFrame:
        """A raw table's current rows, or a published mart."""
        if layer == "raw":
            return self._current(name, self.batches(name) or [])
        return self.spark.read.parquet(self.mart_folders()[name])

    def exists(self, layer: str, name: str) -> bool:
        return self.batches(name) is not None if layer == "raw" else name in self.mart_folders()

    # --- marts ------------------------------------------------------------------------

    def mart_folders(self) -> dict[str, str]:
        """The folder of each published mart."""
        _, content = self._versions(f"{self.root}/marts").latest()
        return content or {}

    def write_mart(self, df: DataFrame, name: str) -> str:
        """Write a mart to a new folder without publishing it."""
        folder = f"{self.root}/marts/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder)
        return folder

    def publish(self, folders: dict[str, str]) -> None:
        """Publish marts by their folders, all at once; other marts stay as they are."""
        self._versions(f"{self.root}/marts").update(lambda content: (content or {}) | folders)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """Write and publish a single mart in full, and return it as stored."""
        self.publish({name: self.write_mart(df, name)})
        return self.read("marts", name)

