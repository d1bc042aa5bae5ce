-- Landed inventory_snapshots: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
snapshots_c as (select * from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, on_hand_qty desc nulls last, daily_demand_qty desc nulls last, in_stockout desc nulls last) = 1)
select snapshot_date, sku_id, on_hand_qty, daily_demand_qty, in_stockout, _landed_at from snapshots_c
