-- Operational profile metrics.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
orders_c as (select * from purchase_orders qualify row_number() over (partition by po_id order by _landed_at desc, supplier_id desc nulls last, order_date desc nulls last, promised_date desc nulls last, status desc nulls last) = 1),
shipments_c as (select * from shipments qualify row_number() over (partition by shipment_id order by _landed_at desc, po_id desc nulls last, carrier desc nulls last, ship_date desc nulls last, received_date desc nulls last) = 1),
shipment_lines_c as (select shipment_line_id, shipped_qty, received_qty, _landed_at from shipment_lines qualify row_number() over (partition by shipment_line_id order by _landed_at desc, shipped_qty desc nulls last, received_qty desc nulls last) = 1),
inspections_c as (select inspection_id, defect_qty, _landed_at from quality_inspections qualify row_number() over (partition by inspection_id order by _landed_at desc, defect_qty desc nulls last) = 1),
snapshots_c as (select snapshot_date, sku_id, daily_demand_qty, in_stockout, _landed_at from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, daily_demand_qty desc nulls last, in_stockout desc nulls last) = 1),
events_c as (select event_id, event_type, _landed_at from material_flow_events qualify row_number() over (partition by event_id order by _landed_at desc, event_type desc nulls last) = 1),
fs as (select (s.received_date <= o.promised_date) as is_on_time from shipments_c s join orders_c o on o.po_id = s.po_id)
select 'on_time_rate' as metric, 'all' as key, (count(*) filter (where is_on_time))::double / nullif(count(is_on_time), 0) as value from fs
union all
select 'short_receipts', 'all', count(*) filter (where received_qty < shipped_qty)::double from shipment_lines_c
union all
select 'defective_inspections', 'all', count(*) filter (where defect_qty > 0)::double from inspections_c
union all
select 'stockout_days', 'all', count(*) filter (where in_stockout)::double from snapshots_c
union all
select 'demand_by_month', strftime(snapshot_date, '%Y-%m'), sum(daily_demand_qty)::double from snapshots_c group by 2
union all
select 'event_types', event_type, count(*)::double from events_c group by 2
union all
select 'orders_by_month', strftime(order_date, '%Y-%m'), count(*)::double from orders_c group by 2
