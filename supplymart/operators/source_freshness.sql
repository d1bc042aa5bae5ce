-- Declared supplier source freshness.
-- Independent DuckDB statement of the query over the delivered tables.
select 'suppliers' as table_name, (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from suppliers)))::double / 3600000000.0 as age_hours, case when (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from suppliers)))::double / 3600000000.0 is null then 'error' when (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from suppliers)))::double / 3600000000.0 <= 24 then 'pass' when (epoch_us(timestamptz '2025-07-02 00:00:00+00') - epoch_us((select max(_landed_at) from suppliers)))::double / 3600000000.0 <= 72 then 'warn' else 'error' end as status
