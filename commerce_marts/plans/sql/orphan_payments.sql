-- Payment rows whose order id matches no order.
select id, order_id from raw_payments p where order_id is not null and not exists (select 1 from raw_orders o where o.id = p.order_id)
