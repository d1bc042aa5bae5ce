-- Inspection fact with defects per million.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
inspections_c as (select * from quality_inspections qualify row_number() over (partition by inspection_id order by _landed_at desc, shipment_line_id desc nulls last, sku_id desc nulls last, inspection_date desc nulls last, inspected_qty desc nulls last, defect_qty desc nulls last, disposition desc nulls last) = 1),
skus_c as (select * from skus qualify row_number() over (partition by sku_id order by _landed_at desc, description desc nulls last, category desc nulls last, primary_supplier_id desc nulls last, unit_cost desc nulls last, unit_of_measure desc nulls last, abc_class desc nulls last) = 1)
select i.inspection_id, i.shipment_line_id, i.sku_id, k.primary_supplier_id as supplier_id, i.inspection_date, i.inspected_qty, i.defect_qty, i.disposition,
       case when i.inspected_qty > 0 and i.defect_qty is not null then (case when (i.inspected_qty) <> 0 then sign(i.defect_qty) * sign(i.inspected_qty) * ((2 * abs(1000000 * (i.defect_qty)::hugeint) * 10 + abs(i.inspected_qty)) // (2 * abs(i.inspected_qty))) / 10.0 end) end as defect_ppm
from inspections_c i join skus_c k on k.sku_id = i.sku_id
