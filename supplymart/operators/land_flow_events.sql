-- Landed material_flow_events: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
events_c as (select * from material_flow_events qualify row_number() over (partition by event_id order by _landed_at desc, event_type desc nulls last, sku_id desc nulls last, qty desc nulls last, event_ts desc nulls last, reference_type desc nulls last, reference_id desc nulls last) = 1)
select event_id, event_type, sku_id, qty, event_ts, reference_type, reference_id, _landed_at from events_c
