-- On-time rate and mean lead time per normalised carrier name.
-- Independent DuckDB statement of the query over the delivered tables. Current rows are the
-- latest _landed_at per key (ties: the greatest row); ratios round half away from zero on exact integers.
with
shipments_c as (select * from shipments qualify row_number() over (partition by shipment_id order by _landed_at desc, po_id desc nulls last, carrier desc nulls last, ship_date desc nulls last, received_date desc nulls last) = 1),
orders_c as (select * from purchase_orders qualify row_number() over (partition by po_id order by _landed_at desc, supplier_id desc nulls last, order_date desc nulls last, promised_date desc nulls last, status desc nulls last) = 1),
fs as (select lower(regexp_replace(s.carrier, '^\s+|\s+$', '', 'g')) as carrier_name, (s.received_date <= o.promised_date) as is_on_time, (s.received_date - o.order_date) as lead from shipments_c s join orders_c o on o.po_id = s.po_id),
agg as (select carrier_name, count(*)::hugeint as shipments, count(*) filter (where is_on_time)::hugeint as on_time, sum(lead)::hugeint as lead_sum, count(lead)::hugeint as lead_count from fs group by carrier_name)
select carrier_name, shipments::bigint as shipments, (case when (shipments) <> 0 then sign(on_time) * sign(shipments) * ((2 * abs((on_time)::hugeint) * 10000 + abs(shipments)) // (2 * abs(shipments))) / 10000.0 end) as otd_rate, (case when (lead_count) <> 0 then sign(lead_sum) * sign(lead_count) * ((2 * abs((lead_sum)::hugeint) * 10 + abs(lead_count)) // (2 * abs(lead_count))) / 10.0 end) as avg_lead_time_days from agg
