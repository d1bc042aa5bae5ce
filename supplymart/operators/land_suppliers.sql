-- Landed suppliers: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
suppliers_c as (select * from suppliers qualify row_number() over (partition by supplier_id order by _landed_at desc, supplier_name desc nulls last, country desc nulls last, tier desc nulls last, category desc nulls last, promised_lead_time_days desc nulls last, onboarded_date desc nulls last) = 1)
select supplier_id, supplier_name, country, tier, category, promised_lead_time_days, onboarded_date, _landed_at from suppliers_c
