-- Completed orders whose final amount is not positive.
with current_orders as (
    select * from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
),
orders as (
    select o.id as order_id, o.customer_id, o.order_date, o.status, c.created_at as customer_created_at
    from current_orders o
    join raw_customers c on c.id = o.customer_id and c.created_at is not null
    where o.order_date between date '2020-01-01' and date '2025-01-31'
),
payments as (
    select distinct * from raw_payments
    where id is not null and order_id is not null and created_at is not null
      and (amount is null or amount > 0)
),
amounts as (
    select order_id, sum(cast(amount as decimal(18, 0)) * 0.01) as total, count(*) as n
    from payments group by order_id
),
with_amount as (
    select o.*, a.total as paid_total, coalesce(a.total, 0) as amount, coalesce(a.n, 0) as n_payments,
           row_number() over (partition by o.customer_id order by o.order_date, o.order_id) as seq
    from orders o left join amounts a using (order_id)
)
select order_id, cast(amount as decimal(38, 2)) as final_order_amount
from with_amount
where status = 'delivered' and amount <= 0
