-- Exact repeats and changed keys per delivered table.
-- Independent DuckDB statement of the query over the delivered tables.
select 'suppliers' as table_name, (select count(*) from suppliers)::bigint as delivered_rows, (select count(*) from (select distinct * from suppliers))::bigint as distinct_rows,
  (select count(*) from (select distinct supplier_id from suppliers))::bigint as keys,
  (select count(*) from (select supplier_id from (select distinct * exclude (_landed_at) from suppliers) group by supplier_id having count(*) >= 2))::bigint as changed_keys
union all
select 'skus' as table_name, (select count(*) from skus)::bigint as delivered_rows, (select count(*) from (select distinct * from skus))::bigint as distinct_rows,
  (select count(*) from (select distinct sku_id from skus))::bigint as keys,
  (select count(*) from (select sku_id from (select distinct * exclude (_landed_at) from skus) group by sku_id having count(*) >= 2))::bigint as changed_keys
union all
select 'purchase_orders' as table_name, (select count(*) from purchase_orders)::bigint as delivered_rows, (select count(*) from (select distinct * from purchase_orders))::bigint as distinct_rows,
  (select count(*) from (select distinct po_id from purchase_orders))::bigint as keys,
  (select count(*) from (select po_id from (select distinct * exclude (_landed_at) from purchase_orders) group by po_id having count(*) >= 2))::bigint as changed_keys
union all
select 'purchase_order_lines' as table_name, (select count(*) from purchase_order_lines)::bigint as delivered_rows, (select count(*) from (select distinct * from purchase_order_lines))::bigint as distinct_rows,
  (select count(*) from (select distinct po_line_id from purchase_order_lines))::bigint as keys,
  (select count(*) from (select po_line_id from (select distinct * exclude (_landed_at) from purchase_order_lines) group by po_line_id having count(*) >= 2))::bigint as changed_keys
union all
select 'shipments' as table_name, (select count(*) from shipments)::bigint as delivered_rows, (select count(*) from (select distinct * from shipments))::bigint as distinct_rows,
  (select count(*) from (select distinct shipment_id from shipments))::bigint as keys,
  (select count(*) from (select shipment_id from (select distinct * exclude (_landed_at) from shipments) group by shipment_id having count(*) >= 2))::bigint as changed_keys
union all
select 'shipment_lines' as table_name, (select count(*) from shipment_lines)::bigint as delivered_rows, (select count(*) from (select distinct * from shipment_lines))::bigint as distinct_rows,
  (select count(*) from (select distinct shipment_line_id from shipment_lines))::bigint as keys,
  (select count(*) from (select shipment_line_id from (select distinct * exclude (_landed_at) from shipment_lines) group by shipment_line_id having count(*) >= 2))::bigint as changed_keys
union all
select 'quality_inspections' as table_name, (select count(*) from quality_inspections)::bigint as delivered_rows, (select count(*) from (select distinct * from quality_inspections))::bigint as distinct_rows,
  (select count(*) from (select distinct inspection_id from quality_inspections))::bigint as keys,
  (select count(*) from (select inspection_id from (select distinct * exclude (_landed_at) from quality_inspections) group by inspection_id having count(*) >= 2))::bigint as changed_keys
union all
select 'inventory_snapshots' as table_name, (select count(*) from inventory_snapshots)::bigint as delivered_rows, (select count(*) from (select distinct * from inventory_snapshots))::bigint as distinct_rows,
  (select count(*) from (select distinct snapshot_date, sku_id from inventory_snapshots))::bigint as keys,
  (select count(*) from (select snapshot_date, sku_id from (select distinct * exclude (_landed_at) from inventory_snapshots) group by snapshot_date, sku_id having count(*) >= 2))::bigint as changed_keys
union all
select 'material_flow_events' as table_name, (select count(*) from material_flow_events)::bigint as delivered_rows, (select count(*) from (select distinct * from material_flow_events))::bigint as distinct_rows,
  (select count(*) from (select distinct event_id from material_flow_events))::bigint as keys,
  (select count(*) from (select event_id from (select distinct * exclude (_landed_at) from material_flow_events) group by event_id having count(*) >= 2))::bigint as changed_keys
