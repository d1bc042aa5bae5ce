-- Purchase order cycle: last receipt and days to closure for closed orders.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
orders_c as (select * from purchase_orders qualify row_number() over (partition by po_id order by _landed_at desc, supplier_id desc nulls last, order_date desc nulls last, promised_date desc nulls last, status desc nulls last) = 1),
lines_c as (select * from purchase_order_lines qualify row_number() over (partition by po_line_id order by _landed_at desc, po_id desc nulls last, sku_id desc nulls last, ordered_qty desc nulls last, unit_price desc nulls last) = 1),
shipment_lines_c as (select * from shipment_lines qualify row_number() over (partition by shipment_line_id order by _landed_at desc, shipment_id desc nulls last, po_line_id desc nulls last, sku_id desc nulls last, shipped_qty desc nulls last, received_qty desc nulls last, received_date desc nulls last) = 1),
closure as (select l.po_id, max(sl.received_date) as closure_date from shipment_lines_c sl join lines_c l on l.po_line_id = sl.po_line_id group by l.po_id)
select o.po_id, o.supplier_id, o.order_date, o.promised_date, o.status, c.closure_date,
       case when o.status = 'closed' then (c.closure_date - o.order_date)::int end as cycle_time_days
from orders_c o left join closure c on c.po_id = o.po_id
