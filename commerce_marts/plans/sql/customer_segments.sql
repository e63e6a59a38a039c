-- Per-customer counts, lifetime value, recency (as of 2025-01-31), stage and tiers.
with current_orders as (
    select * from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
),
orders as (
    select o.id as order_id, o.customer_id, o.order_date, o.status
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
per_customer as (
    select
        o.customer_id,
        count(*) as total_orders,
        count(*) filter (where o.status = 'delivered') as completed_orders,
        cast(sum(coalesce(a.total, 0)) as decimal(38, 2)) as lifetime_value,
        max(o.order_date) as last_order_date
    from orders o left join amounts a using (order_id)
    group by o.customer_id
)
select
    customer_id,
    total_orders,
    completed_orders,
    lifetime_value,
    last_order_date,
    date_diff('day', last_order_date, date '2025-01-31') as days_since_last_order,
    case
        when total_orders = 1 and date_diff('day', last_order_date, date '2025-01-31') <= 30 then 'New Customer'
        when date_diff('day', last_order_date, date '2025-01-31') <= 30 then 'Active Customer'
        when date_diff('day', last_order_date, date '2025-01-31') <= 90 then 'At Risk'
        when date_diff('day', last_order_date, date '2025-01-31') <= 365 then 'Dormant'
        else 'Lost Customer'
    end as customer_lifecycle_stage,
    case
        when lifetime_value >= 1000 then 'High Value'
        when lifetime_value >= 500 then 'Medium Value'
        when lifetime_value >= 100 then 'Low Value'
        else 'Minimal Value'
    end as customer_value_tier,
    case
        when total_orders >= 10 then 'Frequent Buyer'
        when total_orders >= 5 then 'Regular Buyer'
        when total_orders >= 2 then 'Repeat Buyer'
        else 'One-time Buyer'
    end as order_frequency_tier
from per_customer
