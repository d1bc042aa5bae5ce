-- Landed purchase_order_lines: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
lines_c as (select * from purchase_order_lines qualify row_number() over (partition by po_line_id order by _landed_at desc, po_id desc nulls last, sku_id desc nulls last, ordered_qty desc nulls last, unit_price desc nulls last) = 1)
select po_line_id, po_id, sku_id, ordered_qty, unit_price, _landed_at from lines_c
