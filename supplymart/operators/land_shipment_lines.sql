-- Landed shipment_lines: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
shipment_lines_c as (select * from shipment_lines qualify row_number() over (partition by shipment_line_id order by _landed_at desc, shipment_id desc nulls last, po_line_id desc nulls last, sku_id desc nulls last, shipped_qty desc nulls last, received_qty desc nulls last, received_date desc nulls last) = 1)
select shipment_line_id, shipment_id, po_line_id, sku_id, shipped_qty, received_qty, received_date, _landed_at from shipment_lines_c
