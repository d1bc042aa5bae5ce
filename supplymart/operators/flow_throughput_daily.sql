-- Events and quantity per SKU, day and movement type.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
events_c as (select event_id, event_type, sku_id, qty, event_ts, _landed_at from material_flow_events qualify row_number() over (partition by event_id order by _landed_at desc, event_type desc nulls last, sku_id desc nulls last, qty desc nulls last, event_ts desc nulls last) = 1)
select sku_id, event_ts, event_type, count(*)::bigint as event_count, sum(qty)::bigint as total_qty from events_c group by all
