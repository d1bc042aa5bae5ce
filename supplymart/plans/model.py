"""The star schema as one lazily built graph of DataFrames.

``SupplyChainModel`` reduces each source table to its current rows once and
derives staging, intermediate models, facts, dimensions and KPI marts from
them on demand.  Nothing runs until an action; a DataFrame used by several
marts is one plan node, so Spark reuses its exchanges within one query.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from supplymart.operators import intermediate as I
from supplymart.operators import marts as M
from supplymart.operators import staging as S
from supplymart.operators.current import latest_rows
from supplymart.operators.spread import frequent_keys
from supplymart.schemas import LANDED_AT, SPECS
from supplymart.sources.tables import read_deliveries

#: The table in which the frequent values of a column show.
FREQUENT_IN = {"sku_id": "quality_inspections", "supplier_id": "purchase_orders"}


class SupplyChainModel:
    """Lazily built layers over the current rows of the nine source tables.

    Built either from delivery logs (reduced to current rows on first use) or
    from tables that already hold current rows, such as landed raw tables.
    ``frequent`` names known frequent values of key columns, so that they aren't looked for.
    """

    def __init__(
        self,
        current: dict[str, DataFrame] | None = None,
        deliveries: dict[str, DataFrame] | None = None,
        frequent: dict[str, list] | None = None,
    ):
        self._given = dict(current or {})
        self._deliveries = dict(deliveries or {})
        self._cache: dict[tuple, DataFrame] = {}
        self._frequent = dict(frequent or {})

    @classmethod
    def from_deliveries(cls, deliveries: dict[str, DataFrame]) -> SupplyChainModel:
        """A model over delivery logs; current rows are the latest ``_landed_at`` per key."""
        return cls(deliveries=deliveries)

    @classmethod
    def from_source_dir(cls, spark: SparkSession, source_dir: str, tables=None) -> SupplyChainModel:
        """Read the delivered tables of a source folder lazily; only the tables a mart uses are scanned."""
        names = list(tables or SPECS)
        return _LazySourceModel(spark, source_dir, names)

    def deliveries(self, table: str) -> DataFrame:
        """All delivered rows of a table (for a model over current rows: those rows)."""
        if table in self._given:
            return self._given[table]
        return self._deliveries[table]

    def current(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Current rows of a table, optionally only the key, ``columns`` and the landing stamp.

        A projection is deduplicated on its own columns, so the scan reads only
        those (ties at the latest stamp then keep the greatest projected row).
        """
        spec = SPECS[table]
        wanted = None if columns is None else tuple(c for c in spec.value_columns if c in set(columns))
        cache_key = (table, wanted)
        if cache_key not in self._cache:
            if table in self._given:
                df = self._given[table]
                if wanted is not None:
                    stamp = [LANDED_AT] if LANDED_AT in df.columns else []
                    df = df.select(*spec.key, *wanted, *stamp)
            else:
                df = self.deliveries(table)
                if wanted is not None:
                    df = df.select(*spec.key, *wanted, LANDED_AT)
                df = latest_rows(df, spec.key)
            self._cache[cache_key] = df
        return self._cache[cache_key]

    def keys(self, table: str) -> DataFrame:
        """The distinct keys of a table: the keys of its current rows, without choosing rows."""
        return self.deliveries(table).select(*SPECS[table].key).distinct()

    def newest_stamps(self, table: str) -> DataFrame:
        """The landing stamps of a table; their maximum equals that of its current rows."""
        return self.deliveries(table).select(LANDED_AT)

    def frequent(self, column: str) -> list:
        """Frequent values of a key column that many rows refer to, as the delivered rows show them.

        They are read from one source table, without reducing it to current rows.
        """
        if column not in self._frequent:
            table = FREQUENT_IN.get(column)
            self._frequent[column] = frequent_keys(self.deliveries(table), column) if table else []
        return self._frequent[column]

    # staging
    def stg(self, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        return S.stage(self.current(table, columns), SPECS[table])

    # intermediate
    @cached_property
    def int_shipment_delivery(self) -> DataFrame:
        return I.int_shipment_delivery(self.stg("shipments"), self.stg("purchase_orders"))

    @cached_property
    def int_po_line_fulfillment(self) -> DataFrame:
        return I.int_po_line_fulfillment(
            self.stg("purchase_order_lines"), self.stg("purchase_orders"), self.stg("shipment_lines")
        )

    @cached_property
    def int_po_cycle(self) -> DataFrame:
        return I.int_po_cycle(self.stg("purchase_orders"), self.stg("purchase_order_lines"), self.stg("shipment_lines"))

    @cached_property
    def int_inspection_quality(self) -> DataFrame:
        return I.int_inspection_quality(self.stg("quality_inspections"), self.stg("skus"), self.frequent("sku_id"))

    @cached_property
    def int_inventory_daily(self) -> DataFrame:
        return I.int_inventory_daily(self.stg("inventory_snapshots"))

    # dimensions and facts
    @cached_property
    def dim_supplier(self) -> DataFrame:
        return M.dim_supplier(self.stg("suppliers"), self.stg("skus"))

    @cached_property
    def dim_sku(self) -> DataFrame:
        return M.dim_sku(self.stg("skus"), self.stg("suppliers"))

    @cached_property
    def fct_purchase_order_lines(self) -> DataFrame:
        return M.fct_purchase_order_lines(self.int_po_line_fulfillment)

    @cached_property
    def fct_shipments(self) -> DataFrame:
        return M.fct_shipments(self.int_shipment_delivery)

    @cached_property
    def fct_quality_inspections(self) -> DataFrame:
        return M.fct_quality_inspections(self.int_inspection_quality)

    @cached_property
    def fct_inventory_daily(self) -> DataFrame:
        return M.fct_inventory_daily(self.stg("inventory_snapshots"))

    # KPI marts
    @cached_property
    def kpi_supplier_scorecard(self) -> DataFrame:
        return M.kpi_supplier_scorecard(
            self.dim_supplier,
            self.fct_shipments,
            self.fct_purchase_order_lines,
            self.int_po_cycle,
            self.fct_quality_inspections,
        )

    @cached_property
    def kpi_supplier_monthly(self) -> DataFrame:
        return M.kpi_supplier_monthly(self.fct_shipments, self.fct_purchase_order_lines, self.fct_quality_inspections)

    @cached_property
    def kpi_sku_inventory(self) -> DataFrame:
        return M.kpi_sku_inventory(self.fct_inventory_daily, self.dim_sku)

    def use(self, name: str, stored: DataFrame) -> None:
        """Take a mart from its stored table from here on, also for the marts built on it."""
        self.__dict__[name] = stored

    def mart(self, name: str) -> DataFrame:
        """A mart or intermediate model by name."""
        if name.startswith("stg_"):
            return self.stg(name[4:])
        return getattr(self, name)


# The nine marts, in build order: facts and dimensions before the KPIs made from them.
MART_NAMES = (
    "dim_supplier",
    "dim_sku",
    "fct_purchase_order_lines",
    "fct_shipments",
    "fct_quality_inspections",
    "fct_inventory_daily",
    "kpi_supplier_scorecard",
    "kpi_supplier_monthly",
    "kpi_sku_inventory",
)


class _LazySourceModel(SupplyChainModel):
    """A model whose delivery logs are read from a source folder on first use."""

    def __init__(self, spark: SparkSession, source_dir: str, names: list[str]):
        super().__init__()
        self._spark = spark
        self._source_dir = source_dir
        self._names = names

    def deliveries(self, table: str) -> DataFrame:
        if table not in self._deliveries:
            if table not in self._names:
                raise ValueError(f"table {table} is not part of this model")
            self._deliveries[table] = read_deliveries(self._spark, self._source_dir, table)
        return self._deliveries[table]
