-- Distinct keys per landed table.
-- Independent DuckDB statement of the query over the delivered tables.
select 'suppliers' as table_name, count(*)::bigint as row_count from (select distinct supplier_id from suppliers)
union all
select 'skus' as table_name, count(*)::bigint as row_count from (select distinct sku_id from skus)
union all
select 'purchase_orders' as table_name, count(*)::bigint as row_count from (select distinct po_id from purchase_orders)
union all
select 'purchase_order_lines' as table_name, count(*)::bigint as row_count from (select distinct po_line_id from purchase_order_lines)
union all
select 'shipments' as table_name, count(*)::bigint as row_count from (select distinct shipment_id from shipments)
union all
select 'shipment_lines' as table_name, count(*)::bigint as row_count from (select distinct shipment_line_id from shipment_lines)
union all
select 'quality_inspections' as table_name, count(*)::bigint as row_count from (select distinct inspection_id from quality_inspections)
union all
select 'inventory_snapshots' as table_name, count(*)::bigint as row_count from (select distinct snapshot_date, sku_id from inventory_snapshots)
union all
select 'material_flow_events' as table_name, count(*)::bigint as row_count from (select distinct event_id from material_flow_events)
