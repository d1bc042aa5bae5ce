-- Row-count check on landed suppliers, minimum 10.
-- Independent DuckDB statement of the query over the delivered tables.
select 'row_count' as check_name, 'suppliers' as table_name, null::varchar as column_name, count(distinct supplier_id)::double as observed, 10.0 as threshold, count(distinct supplier_id) >= 10 as passed from suppliers
