-- Supplier dimension with the number of SKUs naming each as primary supplier.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
suppliers_c as (select * from suppliers qualify row_number() over (partition by supplier_id order by _landed_at desc, supplier_name desc nulls last, country desc nulls last, tier desc nulls last, category desc nulls last, promised_lead_time_days desc nulls last, onboarded_date desc nulls last) = 1),
skus_c as (select * from skus qualify row_number() over (partition by sku_id order by _landed_at desc, description desc nulls last, category desc nulls last, primary_supplier_id desc nulls last, unit_cost desc nulls last, unit_of_measure desc nulls last, abc_class desc nulls last) = 1),
counts as (select primary_supplier_id as supplier_id, count(*) as n from skus_c where primary_supplier_id is not null group by 1)
select s.supplier_id, s.supplier_name, s.country, s.tier, s.category, s.promised_lead_time_days, s.onboarded_date, coalesce(c.n, 0)::bigint as sku_count
from suppliers_c s left join counts c on c.supplier_id = s.supplier_id
