-- Supplier versions with validity intervals.
-- Independent DuckDB statement of the query over the delivered tables.
with d as (select distinct * from suppliers),
l as (select *, row_number() over w as rn, lag(supplier_name) over w as p_supplier_name, lag(country) over w as p_country, lag(tier) over w as p_tier, lag(category) over w as p_category, lag(promised_lead_time_days) over w as p_promised_lead_time_days, lag(onboarded_date) over w as p_onboarded_date from d window w as (partition by supplier_id order by _landed_at, supplier_name nulls first, country nulls first, tier nulls first, category nulls first, promised_lead_time_days nulls first, onboarded_date nulls first)),
v as (select * from l where rn = 1 or p_supplier_name is distinct from supplier_name or p_country is distinct from country or p_tier is distinct from tier or p_category is distinct from category or p_promised_lead_time_days is distinct from promised_lead_time_days or p_onboarded_date is distinct from onboarded_date)
select supplier_id, _landed_at as valid_from, lead(_landed_at) over (partition by supplier_id order by _landed_at, supplier_name nulls first, country nulls first, tier nulls first, category nulls first, promised_lead_time_days nulls first, onboarded_date nulls first) as valid_to,
  lead(_landed_at) over (partition by supplier_id order by _landed_at, supplier_name nulls first, country nulls first, tier nulls first, category nulls first, promised_lead_time_days nulls first, onboarded_date nulls first) is null as is_current, supplier_name, country, tier, category, promised_lead_time_days, onboarded_date from v
