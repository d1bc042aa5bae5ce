-- Disposition derived from the defect share.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
inspections_c as (select inspection_id, inspected_qty, defect_qty, disposition, _landed_at from quality_inspections qualify row_number() over (partition by inspection_id order by _landed_at desc, inspected_qty desc nulls last, defect_qty desc nulls last, disposition desc nulls last) = 1),
d as (select inspection_id, disposition, case when inspected_qty is null or defect_qty is null then null when defect_qty = 0 or inspected_qty = 0 then 'accept' when defect_qty::bigint * 20 < inspected_qty then 'rework' else 'reject' end as derived_disposition from inspections_c)
select inspection_id, disposition, derived_disposition, (derived_disposition = disposition) as matches from d
