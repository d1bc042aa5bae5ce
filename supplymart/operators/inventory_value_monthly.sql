-- Stock value, cost of goods sold and turns at cost per SKU category and month.
-- Independent DuckDB statement of the query over the delivered tables; ratios round half away from zero on whole cents.
with
days as (select snapshot_date, sku_id, on_hand_qty, daily_demand_qty from inventory_snapshots
  qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, on_hand_qty desc nulls last, daily_demand_qty desc nulls last) = 1),
known as (select sku_id, arg_max({'c': category}, _landed_at).c as category from skus group by sku_id),
costed as (select d.*, k.category,
    (select s.unit_cost from skus s where s.sku_id = d.sku_id
     order by s._landed_at < d.snapshot_date + interval 1 day desc,
       case when s._landed_at < d.snapshot_date + interval 1 day then -epoch_us(s._landed_at) else epoch_us(s._landed_at) end limit 1) as unit_cost
  from days d left join known k using (sku_id)),
cents as (select category, date_trunc('month', snapshot_date)::date as month, snapshot_date,
    on_hand_qty * (unit_cost * 100)::hugeint as stock, daily_demand_qty * (unit_cost * 100)::hugeint as used from costed),
sums as (select category, month, count(*) filter (where stock is null or used is null) as unvalued_rows,
    sum(stock) filter (where used is not null)::hugeint as stock, sum(used) filter (where stock is not null)::hugeint as used,
    count(distinct snapshot_date) filter (where stock is not null and used is not null)::hugeint as n from cents group by all)
select category, month,
  case when n > 0 then sign(stock) * ((2 * abs(stock) + n) // (2 * n)) / 100.0 end as avg_stock_value,
  (used / 100.0)::decimal(33, 2) as cogs,
  case when stock <> 0 then sign(stock) * sign(used) * ((2 * 36500 * abs(used) + abs(stock)) // (2 * abs(stock))) / 100.0 end as inventory_turns,
  unvalued_rows
from sums
