-- Landed shipments: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
shipments_c as (select * from shipments qualify row_number() over (partition by shipment_id order by _landed_at desc, po_id desc nulls last, carrier desc nulls last, ship_date desc nulls last, received_date desc nulls last) = 1)
select shipment_id, po_id, carrier, ship_date, received_date, _landed_at from shipments_c
