-- Received and putaway events from receipts in the period.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
shipment_lines_c as (select shipment_line_id, shipment_id, sku_id, received_qty, received_date, _landed_at from shipment_lines qualify row_number() over (partition by shipment_line_id order by _landed_at desc, shipment_id desc nulls last, sku_id desc nulls last, received_qty desc nulls last, received_date desc nulls last) = 1),
r as (select * from shipment_lines_c where received_date >= date '2025-01-01' and received_date < date '2025-07-01')
select shipment_line_id || ':received' as event_id, 'received' as event_type, sku_id, received_qty as qty, received_date as event_ts, 'shipment' as reference_type, shipment_id as reference_id from r
union all
select shipment_line_id || ':putaway', 'putaway', sku_id, received_qty, case when received_date + 1 >= date '2025-07-01' then received_date else (received_date + 1)::date end, 'shipment', shipment_id from r
