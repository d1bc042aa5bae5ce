-- Daily SKU stock with all-history mean demand and days of supply, unrounded.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
snapshots_c as (select * from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, on_hand_qty desc nulls last, daily_demand_qty desc nulls last, in_stockout desc nulls last) = 1),
demand as (select *, sum(daily_demand_qty) over (partition by sku_id) as dsum, count(daily_demand_qty) over (partition by sku_id) as dcnt from snapshots_c)
select snapshot_date, sku_id, on_hand_qty, daily_demand_qty, in_stockout,
       case when dcnt > 0 then dsum::double / dcnt end as avg_daily_demand,
       case when dsum > 0 and on_hand_qty is not null then (on_hand_qty::bigint * dcnt)::double / dsum end as days_of_supply
from demand
