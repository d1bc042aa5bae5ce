-- Rows breaking the quantity rules.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
shipment_lines_c as (select shipment_line_id, po_line_id, shipped_qty, received_qty, _landed_at from shipment_lines qualify row_number() over (partition by shipment_line_id order by _landed_at desc, po_line_id desc nulls last, shipped_qty desc nulls last, received_qty desc nulls last) = 1),
lines_c as (select po_line_id, ordered_qty, _landed_at from purchase_order_lines qualify row_number() over (partition by po_line_id order by _landed_at desc, ordered_qty desc nulls last) = 1),
inspections_c as (select inspection_id, inspected_qty, defect_qty, _landed_at from quality_inspections qualify row_number() over (partition by inspection_id order by _landed_at desc, inspected_qty desc nulls last, defect_qty desc nulls last) = 1)
select 'received_above_shipped' as rule, shipment_line_id as id from shipment_lines_c where received_qty > shipped_qty
union all
select 'shipped_above_ordered', s.shipment_line_id from shipment_lines_c s join lines_c l on l.po_line_id = s.po_line_id where s.shipped_qty > l.ordered_qty
union all
select 'defects_out_of_range', inspection_id from inspections_c where defect_qty < 0 or defect_qty > inspected_qty
