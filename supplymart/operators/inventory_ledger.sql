-- Dense daily stock ledger, computed by a day-by-day recursion.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with recursive
snapshots_c as (select snapshot_date, sku_id, on_hand_qty, _landed_at from inventory_snapshots qualify row_number() over (partition by snapshot_date, sku_id order by _landed_at desc, on_hand_qty desc nulls last) = 1),
events_c as (select event_id, event_type, sku_id, qty, event_ts, _landed_at from material_flow_events qualify row_number() over (partition by event_id order by _landed_at desc, event_type desc nulls last, sku_id desc nulls last, qty desc nulls last, event_ts desc nulls last) = 1),
openings as (select sku_id, coalesce(first(on_hand_qty order by snapshot_date), 0) as opening from snapshots_c group by sku_id),
days as (select sku_id, unnest(generate_series(date '2025-01-01', date '2025-06-30', interval 1 day))::date as day from openings),
moves as (select d.sku_id, d.day, coalesce(sum(e.qty) filter (where e.event_type = 'received' and e.qty > 0), 0)::bigint as receipts,
    coalesce(sum(e.qty) filter (where e.event_type = 'shipped' and e.qty > 0), 0)::bigint as demand
  from days d left join events_c e on e.sku_id = d.sku_id and e.event_ts = d.day group by d.sku_id, d.day),
numbered as (select *, row_number() over (partition by sku_id order by day) as n from moves),
ledger(sku_id, n, day, receipts, demand, balance) as (
    select m.sku_id, m.n, m.day, m.receipts, m.demand, greatest(0, o.opening + m.receipts - m.demand)::bigint
    from numbered m join openings o on o.sku_id = m.sku_id where m.n = 1
    union all
    select m.sku_id, m.n, m.day, m.receipts, m.demand, greatest(0, l.balance + m.receipts - m.demand)::bigint
    from ledger l join numbered m on m.sku_id = l.sku_id and m.n = l.n + 1
)
select sku_id, day, receipts, demand, balance, balance = 0 as in_stockout from ledger
