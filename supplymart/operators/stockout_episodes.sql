-- Runs of consecutive stockout days per SKU.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
snapshots_c as (select snapshot_date, sku_id, daily_demand_qty, in_stockout, _landed_at from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, daily_demand_qty desc nulls last, in_stockout desc nulls last) = 1),
o as (select *, snapshot_date - (row_number() over (partition by sku_id order by snapshot_date))::int as run from snapshots_c where in_stockout)
select sku_id, min(snapshot_date) as start_date, max(snapshot_date) as end_date, (max(snapshot_date) - min(snapshot_date) + 1)::int as days, sum(daily_demand_qty)::bigint as demand from o group by sku_id, run
