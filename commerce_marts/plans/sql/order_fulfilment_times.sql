-- Days from placement to the first delivered version, per order month of clean current orders.
with current_versions as (
    select * from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
),
orders as (
    select id as order_id, order_date, created_at
    from current_versions
    where customer_id is not null and order_date between date '2020-01-01' and date '2025-01-31'
      and created_at is not null
),
delivered as (
    select id as order_id, min(updated_at) as delivered_at
    from raw_orders
    where status = 'delivered' and updated_at is not null
    group by id
),
days as (
    select cast(date_trunc('month', o.order_date) as date) as order_month,
           date_sub('second', o.created_at, d.delivered_at) / 86400.0 as d
    from orders o join delivered d using (order_id)
)
select order_month, count(*) as delivered_orders, sum(d) / count(*) as avg_days_to_delivery,
       cast(count(*) filter (where d <= 7) as double) / count(*) as share_within_week,
       max(d) as max_days_to_delivery
from days group by order_month
