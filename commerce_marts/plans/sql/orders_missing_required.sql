-- One row per order row and required column that is null.
select id, 'customer_id' as column_name from raw_orders where customer_id is null
union all
select id, 'order_date' from raw_orders where order_date is null
union all
select id, 'created_at' from raw_orders where created_at is null
