-- Order rows whose customer id matches no customer.
select id, customer_id from raw_orders o where customer_id is not null and not exists (select 1 from raw_customers c where c.id = o.customer_id)
