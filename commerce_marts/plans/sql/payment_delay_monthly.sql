-- Time from order placement to first clean payment, per order month of clean current orders.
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
payments as (
    select distinct * from raw_payments
    where id is not null and order_id is not null and created_at is not null and (amount is null or amount > 0)
),
first_paid as (
    select order_id, min(created_at) as first_paid from payments group by order_id
),
delays as (
    select cast(date_trunc('month', o.order_date) as date) as order_month,
           date_sub('second', o.created_at, f.first_paid) as s
    from orders o join first_paid f using (order_id)
)
select order_month, count(*) as paid_orders,
       cast(sum(s) as double) / count(*) / 3600.0 as avg_hours_to_first_payment,
       cast(count(*) filter (where s between 0 and 86400) as double) / count(*) as share_paid_within_day,
       count(*) filter (where s < 0) as paid_before_placement
from delays group by order_month
