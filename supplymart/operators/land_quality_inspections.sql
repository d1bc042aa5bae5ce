-- Landed quality_inspections: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
inspections_c as (select * from quality_inspections qualify row_number() over (partition by inspection_id order by _landed_at desc, shipment_line_id desc nulls last, sku_id desc nulls last, inspection_date desc nulls last, inspected_qty desc nulls last, defect_qty desc nulls last, disposition desc nulls last) = 1)
select inspection_id, shipment_line_id, sku_id, inspection_date, inspected_qty, defect_qty, disposition, _landed_at from inspections_c
