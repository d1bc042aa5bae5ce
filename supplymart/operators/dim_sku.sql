-- SKU dimension with the primary supplier's name.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
skus_c as (select * from skus qualify row_number() over (partition by sku_id order by _landed_at desc, description desc nulls last, category desc nulls last, primary_supplier_id desc nulls last, unit_cost desc nulls last, unit_of_measure desc nulls last, abc_class desc nulls last) = 1),
suppliers_c as (select * from suppliers qualify row_number() over (partition by supplier_id order by _landed_at desc, supplier_name desc nulls last, country desc nulls last, tier desc nulls last, category desc nulls last, promised_lead_time_days desc nulls last, onboarded_date desc nulls last) = 1)
select k.sku_id, k.description, k.category, k.primary_supplier_id, s.supplier_name as primary_supplier_name, k.unit_cost, k.unit_of_measure, k.abc_class
from skus_c k left join suppliers_c s on s.supplier_id = k.primary_supplier_id
