-- Row-count gate over the nine landed tables.
-- Independent DuckDB statement of the query over the delivered tables.
select 'row_count' as check_name, 'suppliers' as table_name, null::varchar as column_name, (select count(*) from (select distinct supplier_id from suppliers))::double as observed, 10.0 as threshold, (select count(*) from (select distinct supplier_id from suppliers)) >= 10 as passed
union all
select 'row_count' as check_name, 'skus' as table_name, null::varchar as column_name, (select count(*) from (select distinct sku_id from skus))::double as observed, 100.0 as threshold, (select count(*) from (select distinct sku_id from skus)) >= 100 as passed
union all
select 'row_count' as check_name, 'purchase_orders' as table_name, null::varchar as column_name, (select count(*) from (select distinct po_id from purchase_orders))::double as observed, 100.0 as threshold, (select count(*) from (select distinct po_id from purchase_orders)) >= 100 as passed
union all
select 'row_count' as check_name, 'purchase_order_lines' as table_name, null::varchar as column_name, (select count(*) from (select distinct po_line_id from purchase_order_lines))::double as observed, 100.0 as threshold, (select count(*) from (select distinct po_line_id from purchase_order_lines)) >= 100 as passed
union all
select 'row_count' as check_name, 'shipments' as table_name, null::varchar as column_name, (select count(*) from (select distinct shipment_id from shipments))::double as observed, 100.0 as threshold, (select count(*) from (select distinct shipment_id from shipments)) >= 100 as passed
union all
select 'row_count' as check_name, 'shipment_lines' as table_name, null::varchar as column_name, (select count(*) from (select distinct shipment_line_id from shipment_lines))::double as observed, 100.0 as threshold, (select count(*) from (select distinct shipment_line_id from shipment_lines)) >= 100 as passed
union all
select 'row_count' as check_name, 'quality_inspections' as table_name, null::varchar as column_name, (select count(*) from (select distinct inspection_id from quality_inspections))::double as observed, 100.0 as threshold, (select count(*) from (select distinct inspection_id from quality_inspections)) >= 100 as passed
union all
select 'row_count' as check_name, 'inventory_snapshots' as table_name, null::varchar as column_name, (select count(*) from (select distinct snapshot_date, sku_id from inventory_snapshots))::double as observed, 1000.0 as threshold, (select count(*) from (select distinct snapshot_date, sku_id from inventory_snapshots)) >= 1000 as passed
union all
select 'row_count' as check_name, 'material_flow_events' as table_name, null::varchar as column_name, (select count(*) from (select distinct event_id from material_flow_events))::double as observed, 1000.0 as threshold, (select count(*) from (select distinct event_id from material_flow_events)) >= 1000 as passed
