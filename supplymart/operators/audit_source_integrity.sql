-- Orphan foreign keys per declared relationship; null counts as orphan.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the table's foreign-key columns); parent keys are all delivered keys.
with
skus_fk as (select sku_id, primary_supplier_id, _landed_at from skus qualify row_number() over (partition by sku_id order by _landed_at desc, primary_supplier_id desc nulls last) = 1),
purchase_orders_fk as (select po_id, supplier_id, _landed_at from purchase_orders qualify row_number() over (partition by po_id order by _landed_at desc, supplier_id desc nulls last) = 1),
purchase_order_lines_fk as (select po_line_id, po_id, sku_id, _landed_at from purchase_order_lines qualify row_number() over (partition by po_line_id order by _landed_at desc, po_id desc nulls last, sku_id desc nulls last) = 1),
shipments_fk as (select shipment_id, po_id, _landed_at from shipments qualify row_number() over (partition by shipment_id order by _landed_at desc, po_id desc nulls last) = 1),
shipment_lines_fk as (select shipment_line_id, shipment_id, po_line_id, sku_id, _landed_at from shipment_lines qualify row_number() over (partition by shipment_line_id order by _landed_at desc, shipment_id desc nulls last, po_line_id desc nulls last, sku_id desc nulls last) = 1),
quality_inspections_fk as (select inspection_id, shipment_line_id, sku_id, _landed_at from quality_inspections qualify row_number() over (partition by inspection_id order by _landed_at desc, shipment_line_id desc nulls last, sku_id desc nulls last) = 1),
inventory_snapshots_fk as (select snapshot_date, sku_id, _landed_at from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc) = 1),
material_flow_events_fk as (select event_id, sku_id, _landed_at from material_flow_events qualify row_number() over (partition by event_id order by _landed_at desc, sku_id desc nulls last) = 1)
select 'skus.primary_supplier_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from skus_fk x where not exists (select 1 from suppliers y where y.supplier_id = x.primary_supplier_id)
union all
select 'purchase_orders.supplier_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from purchase_orders_fk x where not exists (select 1 from suppliers y where y.supplier_id = x.supplier_id)
union all
select 'purchase_order_lines.po_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from purchase_order_lines_fk x where not exists (select 1 from purchase_orders y where y.po_id = x.po_id)
union all
select 'shipments.po_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from shipments_fk x where not exists (select 1 from purchase_orders y where y.po_id = x.po_id)
union all
select 'purchase_order_lines.sku_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from purchase_order_lines_fk x where not exists (select 1 from skus y where y.sku_id = x.sku_id)
union all
select 'shipment_lines.sku_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from shipment_lines_fk x where not exists (select 1 from skus y where y.sku_id = x.sku_id)
union all
select 'quality_inspections.sku_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from quality_inspections_fk x where not exists (select 1 from skus y where y.sku_id = x.sku_id)
union all
select 'inventory_snapshots.sku_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from inventory_snapshots_fk x where not exists (select 1 from skus y where y.sku_id = x.sku_id)
union all
select 'material_flow_events.sku_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from material_flow_events_fk x where not exists (select 1 from skus y where y.sku_id = x.sku_id)
union all
select 'shipment_lines.shipment_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from shipment_lines_fk x where not exists (select 1 from shipments y where y.shipment_id = x.shipment_id)
union all
select 'shipment_lines.po_line_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from shipment_lines_fk x where not exists (select 1 from purchase_order_lines y where y.po_line_id = x.po_line_id)
union all
select 'quality_inspections.shipment_line_id' as relationship, count(*)::bigint as orphans, count(*) = 0 as passed from quality_inspections_fk x where not exists (select 1 from shipment_lines y where y.shipment_line_id = x.shipment_line_id)
