-- Ordered spend and lines per supplier and order month.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
lines_c as (select * from purchase_order_lines qualify row_number() over (partition by po_line_id order by _landed_at desc, po_id desc nulls last, sku_id desc nulls last, ordered_qty desc nulls last, unit_price desc nulls last) = 1),
orders_c as (select * from purchase_orders qualify row_number() over (partition by po_id order by _landed_at desc, supplier_id desc nulls last, order_date desc nulls last, promised_date desc nulls last, status desc nulls last) = 1)
select o.supplier_id, date_trunc('month', o.order_date)::date as month, count(*)::bigint as lines, sum(l.ordered_qty)::bigint as ordered_qty, sum(round(l.ordered_qty * l.unit_price, 2)) as spend
from lines_c l join orders_c o on o.po_id = l.po_id group by all
