-- Null rate of received_date in landed shipments, limit 0.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
shipments_c as (select shipment_id, received_date, _landed_at from shipments qualify row_number() over (partition by shipment_id order by _landed_at desc, received_date desc nulls last) = 1)
select 'null_rate' as check_name, 'shipments' as table_name, 'received_date' as column_name, (select (count(*) filter (where received_date is null))::double / nullif(count(*), 0) from shipments_c) as observed, 0.0 as threshold, coalesce((select (count(*) filter (where received_date is null))::double / nullif(count(*), 0) from shipments_c) <= 0, false) as passed
