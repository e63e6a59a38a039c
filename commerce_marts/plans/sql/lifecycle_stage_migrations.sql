-- Customers per month by their lifecycle stage at the end of the month before and at its end.
with current_orders as (
    select * from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
),
orders as (
    select o.customer_id, o.order_date
    from current_orders o
    join raw_customers c on c.id = o.customer_id and c.created_at is not null
    where o.order_date between date '2020-01-01' and date '2025-01-31'
),
month_ends as (
    select last_day(cast(m as date)) as day from range(date '2019-12-01', date '2025-02-01', interval 1 month) t(m)
),
standing as (
    select day, customer_id, count(*) as n, date_diff('day', max(order_date), day) as recency
    from month_ends join orders on order_date <= day
    group by day, customer_id
),
stages as (
    select day, customer_id,
           case when recency <= 30 and n = 1 then 'New Customer'
                when recency <= 30 then 'Active Customer'
                when recency <= 90 then 'At Risk'
                when recency <= 365 then 'Dormant'
                else 'Lost Customer' end as stage
    from standing
),
moves as (
    select cast(date_trunc('month', now_.day) as date) as month, before.stage as from_stage, now_.stage as to_stage, count(*) as customers
    from stages now_
    left join stages before on before.customer_id = now_.customer_id and before.day = cast(date_trunc('month', now_.day) as date) - 1
    where now_.day >= date '2020-01-01'
    group by all
)
select month, from_stage, to_stage, customers,
       customers::double / sum(customers) over (partition by month, from_stage) as share_of_from_stage
from moves
