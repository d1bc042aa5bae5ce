-- Freshness of material_flow_events at 2025-07-02 00:00 UTC, limit 48 hours.
-- Independent DuckDB statement of the query over the delivered tables.
select 'freshness' as check_name, 'material_flow_events' as table_name, '_landed_at' as column_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from material_flow_events)))::double / 3600000000.0 as observed, 48.0 as threshold, coalesce((epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from material_flow_events)))::double / 3600000000.0 <= 48, false) as passed
