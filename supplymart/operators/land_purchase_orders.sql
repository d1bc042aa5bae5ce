-- Landed purchase_orders: the latest delivery per key.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
orders_c as (select * from purchase_orders qualify row_number() over (partition by po_id order by _landed_at desc, supplier_id desc nulls last, order_date desc nulls last, promised_date desc nulls last, status desc nulls last) = 1)
select po_id, supplier_id, order_date, promised_date, status, _landed_at from orders_c
