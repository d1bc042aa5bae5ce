-- Daily inventory fact with rounded mean demand and days of supply.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
snapshots_c as (select * from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, on_hand_qty desc nulls last, daily_demand_qty desc nulls last, in_stockout desc nulls last) = 1),
demand as (select *, sum(daily_demand_qty) over (partition by sku_id) as dsum, count(daily_demand_qty) over (partition by sku_id) as dcnt from snapshots_c)
select sku_id || '|' || strftime(snapshot_date, '%Y-%m-%d') as inventory_day_key, snapshot_date, sku_id, on_hand_qty, daily_demand_qty, in_stockout,
       (case when (dcnt) <> 0 then sign(dsum) * sign(dcnt) * ((2 * abs((dsum)::hugeint) * 100 + abs(dcnt)) // (2 * abs(dcnt))) / 100.0 end) as avg_daily_demand,
       case when dsum > 0 and on_hand_qty is not null then (case when (dsum) <> 0 then sign(on_hand_qty::bigint * dcnt) * sign(dsum) * ((2 * abs((on_hand_qty::bigint * dcnt)::hugeint) * 10 + abs(dsum)) // (2 * abs(dsum))) / 10.0 end) end as days_of_supply
from demand
