-- Distinct customers with a completed order in every span of months.
with current_orders as (
    select * from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
),
active as (
    select distinct o.customer_id, cast(date_trunc('month', o.order_date) as date) as order_month
    from current_orders o
    join raw_customers c on c.id = o.customer_id and c.created_at is not null
    where o.status = 'delivered' and o.order_date between date '2020-01-01' and date '2025-01-31'
),
months as (
    select cast(m as date) as order_month from range(date '2020-01-01', date '2025-02-01', interval 1 month) r(m)
)
select f.order_month as first_month, l.order_month as last_month, count(distinct a.customer_id) as active_customers
from months f
join months l on l.order_month >= f.order_month
left join active a on a.order_month between f.order_month and l.order_month
group by 1, 2
