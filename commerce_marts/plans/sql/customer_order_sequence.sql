-- Position of each order of a known customer in the customer's history.
with current_orders as (
    select * from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
),
orders as (
    select o.id as order_id, o.customer_id, o.order_date, c.created_at as customer_created_at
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
    select order_id, sum(cast(amount as decimal(18, 0)) * 0.01) as total
    from payments group by order_id
),
with_amount as (
    select o.*, coalesce(a.total, 0) as amount
    from orders o left join amounts a using (order_id)
)
select
    order_id,
    customer_id,
    order_date,
    row_number() over w as customer_order_sequence,
    date_diff('day', lag(order_date) over w, order_date) as days_since_previous_order,
    date_diff('day', cast(customer_created_at as date), order_date) as days_as_customer_at_order,
    case row_number() over w when 1 then 'First Order' when 2 then 'Second Order' else 'Repeat Order' end as order_type_category,
    cast(sum(amount) over (w rows between unbounded preceding and current row) as decimal(38, 2)) as customer_running_total,
    avg(cast(amount as double)) over (w rows between 2 preceding and current row) as customer_3_order_avg_amount
from with_amount
window w as (partition by customer_id order by order_date, order_id)
