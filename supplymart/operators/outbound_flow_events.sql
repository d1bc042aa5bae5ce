-- Weekly picked and shipped demand events per SKU.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
snapshots_c as (select snapshot_date, sku_id, daily_demand_qty, _landed_at from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, daily_demand_qty desc nulls last) = 1),
wk as (select sku_id, date_trunc('week', snapshot_date)::date as monday, sum(daily_demand_qty) as demand from snapshots_c group by all having sum(daily_demand_qty) > 0)
select sku_id || ':' || strftime(monday, '%Y-%m-%d') || ':' || t.kind as event_id, t.kind as event_type, sku_id, demand::bigint as qty,
       least(monday + 6, date '2025-06-30')::date as event_ts, 'demand' as reference_type, 'WK-' || strftime(monday, '%Y-%m-%d') as reference_id
from wk cross join (values ('picked'), ('shipped')) t(kind)
