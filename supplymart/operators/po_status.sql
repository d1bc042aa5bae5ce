-- Order status derived from receipts.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row of the columns used); ratios round half away from zero on exact integers.
with
orders_c as (select po_id, status, _landed_at from purchase_orders qualify row_number() over (partition by po_id order by _landed_at desc, status desc nulls last) = 1),
lines_c as (select po_line_id, po_id, ordered_qty, _landed_at from purchase_order_lines qualify row_number() over (partition by po_line_id order by _landed_at desc, po_id desc nulls last, ordered_qty desc nulls last) = 1),
shipment_lines_c as (select shipment_line_id, po_line_id, received_qty, _landed_at from shipment_lines qualify row_number() over (partition by shipment_line_id order by _landed_at desc, po_line_id desc nulls last, received_qty desc nulls last) = 1),
rec as (select po_line_id, sum(received_qty) as received from shipment_lines_c group by 1),
per as (select l.po_id, count(*) as n, bool_and(coalesce(coalesce(r.received, 0) >= l.ordered_qty, false)) as ok from lines_c l left join rec r on r.po_line_id = l.po_line_id group by 1),
derived as (select o.po_id, o.status, case when p.n > 0 and p.ok then 'closed' else 'open' end as derived_status from orders_c o left join per p on p.po_id = o.po_id)
select po_id, status, derived_status, (derived_status is not distinct from status) as matches from derived
