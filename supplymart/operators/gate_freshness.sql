-- Freshness gate at 48 hours for the nine tables.
-- Independent DuckDB statement of the query over the delivered tables.
select 'freshness' as check_name, 'suppliers' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from suppliers)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from suppliers)))::double / 3600000000.0 <= 48, false) as passed
union all
select 'freshness' as check_name, 'skus' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from skus)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from skus)))::double / 3600000000.0 <= 48, false) as passed
union all
select 'freshness' as check_name, 'purchase_orders' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from purchase_orders)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from purchase_orders)))::double / 3600000000.0 <= 48, false) as passed
union all
select 'freshness' as check_name, 'purchase_order_lines' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from purchase_order_lines)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from purchase_order_lines)))::double / 3600000000.0 <= 48, false) as passed
union all
select 'freshness' as check_name, 'shipments' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from shipments)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from shipments)))::double / 3600000000.0 <= 48, false) as passed
union all
select 'freshness' as check_name, 'shipment_lines' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from shipment_lines)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from shipment_lines)))::double / 3600000000.0 <= 48, false) as passed
union all
select 'freshness' as check_name, 'quality_inspections' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from quality_inspections)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from quality_inspections)))::double / 3600000000.0 <= 48, false) as passed
union all
select 'freshness' as check_name, 'inventory_snapshots' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from inventory_snapshots)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from inventory_snapshots)))::double / 3600000000.0 <= 48, false) as passed
union all
select 'freshness' as check_name, 'material_flow_events' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from material_flow_events)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from material_flow_events)))::double / 3600000000.0 <= 48, false) as passed
