-- Quintile scores per customer and the segment they stand for.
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
),
per_customer as (
    select
        customer_id,
        count(*) as total_orders,
        cast(sum(amount) as decimal(38, 2)) as lifetime_value,
        min(order_date) as first_order_date,
        max(order_date) as last_order_date,
        date_diff('day', max(order_date), date '2025-01-31') as days_since_last_order
    from with_amount
    group by customer_id
),
staged as (
    select *,
        case
            when total_orders = 1 and days_since_last_order <= 30 then 'New Customer'
            when days_since_last_order <= 30 then 'Active Customer'
            when days_since_last_order <= 90 then 'At Risk'
            when days_since_last_order <= 365 then 'Dormant'
            else 'Lost Customer'
        end as customer_lifecycle_stage,
        case
            when lifetime_value >= 1000 then 'High Value'
            when lifetime_value >= 500 then 'Medium Value'
            when lifetime_value >= 100 then 'Low Value'
            else 'Minimal Value'
        end as customer_value_tier
    from per_customer
),
scores as (
select
    customer_id,
    ntile(5) over (order by days_since_last_order desc, customer_id) as recency_score,
    ntile(5) over (order by total_orders, customer_id) as frequency_score,
    ntile(5) over (order by lifetime_value, customer_id) as monetary_score
from staged
)
select *, case
    when recency_score >= 4 and frequency_score >= 4 and monetary_score >= 4 then 'Champions'
    when recency_score >= 3 and frequency_score >= 3 then 'Loyal'
    when recency_score >= 3 then 'Promising'
    when frequency_score >= 3 then 'At Risk'
    else 'Hibernating' end as rfm_segment
from scores
