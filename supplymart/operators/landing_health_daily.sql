-- Deliveries of each source table per landing day: new keys, changed rows, exact repeats and freshness.
-- Independent DuckDB statement of the query over the delivered tables.
with
delivered as (
  select 'suppliers' as table_name, supplier_id as key, _landed_at as landed, to_json(t)::varchar as content from suppliers t
  union all select 'skus', sku_id, _landed_at, to_json(t)::varchar from skus t
  union all select 'purchase_orders', po_id, _landed_at, to_json(t)::varchar from purchase_orders t
  union all select 'purchase_order_lines', po_line_id, _landed_at, to_json(t)::varchar from purchase_order_lines t
  union all select 'shipments', shipment_id, _landed_at, to_json(t)::varchar from shipments t
  union all select 'shipment_lines', shipment_line_id, _landed_at, to_json(t)::varchar from shipment_lines t
  union all select 'quality_inspections', inspection_id, _landed_at, to_json(t)::varchar from quality_inspections t
  union all select 'inventory_snapshots', snapshot_date || ' ' || sku_id, _landed_at, to_json(t)::varchar from inventory_snapshots t
  union all select 'material_flow_events', event_id, _landed_at, to_json(t)::varchar from material_flow_events t),
firsts as (select table_name, key, min(landed)::date as day from delivered group by all),
calendar as (select table_name, unnest(generate_series(min(landed)::date, (select max(landed)::date from delivered), interval 1 day))::date as day
  from delivered group by table_name),
counts as (select table_name, landed::date as day, count(*) as n, count(distinct content) as kinds, max(landed) as newest from delivered group by all),
new_keys as (select table_name, day, count(*) as n from firsts group by all)
select c.table_name, c.day as landed_date, coalesce(d.n, 0) as delivered_rows, coalesce(k.n, 0) as new_keys,
  coalesce(d.kinds - coalesce(k.n, 0), 0) as changed_rows, coalesce(d.n - d.kinds, 0) as repeated_rows,
  (sum(k.n) over so_far)::bigint as total_keys,
  max(d.newest) over so_far >= c.day + interval 1 day - interval 48 hours as fresh
from calendar c left join counts d using (table_name, day) left join new_keys k using (table_name, day)
window so_far as (partition by c.table_name order by c.day)
