-- Landed skus: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
skus_c as (select * from skus qualify row_number() over (partition by sku_id order by _landed_at desc, description desc nulls last, category desc nulls last, primary_supplier_id desc nulls last, unit_cost desc nulls last, unit_of_measure desc nulls last, abc_class desc nulls last) = 1)
select sku_id, description, category, primary_supplier_id, unit_cost, unit_of_measure, abc_class, _landed_at from skus_c
