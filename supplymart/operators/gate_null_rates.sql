-- Null-rate gate at zero on twelve critical columns of the landed tables.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
suppliers_c as (select supplier_id, _landed_at from suppliers qualify row_number() over (partition by supplier_id order by _landed_at desc) = 1),
skus_c as (select sku_id, primary_supplier_id, _landed_at from skus qualify row_number() over (partition by sku_id order by _landed_at desc, primary_supplier_id desc nulls last) = 1),
orders_c as (select po_id, supplier_id, order_date, promised_date, _landed_at from purchase_orders qualify row_number() over (partition by po_id order by _landed_at desc, supplier_id desc nulls last, order_date desc nulls last, promised_date desc nulls last) = 1),
lines_c as (select po_line_id, po_id, sku_id, _landed_at from purchase_order_lines qualify row_number() over (partition by po_line_id order by _landed_at desc, po_id desc nulls last, sku_id desc nulls last) = 1),
shipments_c as (select shipment_id, po_id, received_date, _landed_at from shipments qualify row_number() over (partition by shipment_id order by _landed_at desc, po_id desc nulls last, received_date desc nulls last) = 1),
shipment_lines_c as (select shipment_line_id, received_qty, _landed_at from shipment_lines qualify row_number() over (partition by shipment_line_id order by _landed_at desc, received_qty desc nulls last) = 1),
snapshots_c as (select snapshot_date, sku_id, on_hand_qty, _landed_at from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, on_hand_qty desc nulls last) = 1)
select 'null_rate' as check_name, 'suppliers' as table_name, 'supplier_id' as column_name, (select (count(*) filter (where supplier_id is null))::double / nullif(count(*), 0) from suppliers_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where supplier_id is null))::double / nullif(count(*), 0) from suppliers_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'skus' as table_name, 'sku_id' as column_name, (select (count(*) filter (where sku_id is null))::double / nullif(count(*), 0) from skus_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where sku_id is null))::double / nullif(count(*), 0) from skus_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'skus' as table_name, 'primary_supplier_id' as column_name, (select (count(*) filter (where primary_supplier_id is null))::double / nullif(count(*), 0) from skus_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where primary_supplier_id is null))::double / nullif(count(*), 0) from skus_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'purchase_orders' as table_name, 'supplier_id' as column_name, (select (count(*) filter (where supplier_id is null))::double / nullif(count(*), 0) from orders_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where supplier_id is null))::double / nullif(count(*), 0) from orders_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'purchase_orders' as table_name, 'order_date' as column_name, (select (count(*) filter (where order_date is null))::double / nullif(count(*), 0) from orders_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where order_date is null))::double / nullif(count(*), 0) from orders_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'purchase_orders' as table_name, 'promised_date' as column_name, (select (count(*) filter (where promised_date is null))::double / nullif(count(*), 0) from orders_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where promised_date is null))::double / nullif(count(*), 0) from orders_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'purchase_order_lines' as table_name, 'po_id' as column_name, (select (count(*) filter (where po_id is null))::double / nullif(count(*), 0) from lines_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where po_id is null))::double / nullif(count(*), 0) from lines_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'purchase_order_lines' as table_name, 'sku_id' as column_name, (select (count(*) filter (where sku_id is null))::double / nullif(count(*), 0) from lines_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where sku_id is null))::double / nullif(count(*), 0) from lines_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'shipments' as table_name, 'po_id' as column_name, (select (count(*) filter (where po_id is null))::double / nullif(count(*), 0) from shipments_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where po_id is null))::double / nullif(count(*), 0) from shipments_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'shipments' as table_name, 'received_date' as column_name, (select (count(*) filter (where received_date is null))::double / nullif(count(*), 0) from shipments_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where received_date is null))::double / nullif(count(*), 0) from shipments_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'shipment_lines' as table_name, 'received_qty' as column_name, (select (count(*) filter (where received_qty is null))::double / nullif(count(*), 0) from shipment_lines_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where received_qty is null))::double / nullif(count(*), 0) from shipment_lines_c) <= 0, false) as passed
union all
select 'null_rate' as check_name, 'inventory_snapshots' as table_name, 'on_hand_qty' as column_name, (select (count(*) filter (where on_hand_qty is null))::double / nullif(count(*), 0) from snapshots_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where on_hand_qty is null))::double / nullif(count(*), 0) from snapshots_c) <= 0, false) as passed
