-- Delivered rows and landed keys per table.
-- Independent DuckDB statement of the query over the delivered tables.
select 'suppliers' as table_name, (select count(*) from suppliers)::bigint as delivered_rows, (select count(*) from (select distinct supplier_id from suppliers))::bigint as row_count
union all
select 'skus' as table_name, (select count(*) from skus)::bigint as delivered_rows, (select count(*) from (select distinct sku_id from skus))::bigint as row_count
union all
select 'purchase_orders' as table_name, (select count(*) from purchase_orders)::bigint as delivered_rows, (select count(*) from (select distinct po_id from purchase_orders))::bigint as row_count
union all
select 'purchase_order_lines' as table_name, (select count(*) from purchase_order_lines)::bigint as delivered_rows, (select count(*) from (select distinct po_line_id from purchase_order_lines))::bigint as row_count
union all
select 'shipments' as table_name, (select count(*) from shipments)::bigint as delivered_rows, (select count(*) from (select distinct shipment_id from shipments))::bigint as row_count
union all
select 'shipment_lines' as table_name, (select count(*) from shipment_lines)::bigint as delivered_rows, (select count(*) from (select distinct shipment_line_id from shipment_lines))::bigint as row_count
union all
select 'quality_inspections' as table_name, (select count(*) from quality_inspections)::bigint as delivered_rows, (select count(*) from (select distinct inspection_id from quality_inspections))::bigint as row_count
union all
select 'inventory_snapshots' as table_name, (select count(*) from inventory_snapshots)::bigint as delivered_rows, (select count(*) from (select distinct snapshot_date, sku_id from inventory_snapshots))::bigint as row_count
union all
select 'material_flow_events' as table_name, (select count(*) from material_flow_events)::bigint as delivered_rows, (select count(*) from (select distinct event_id from material_flow_events))::bigint as row_count
