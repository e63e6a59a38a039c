-- Why each month's revenue changed, from a full grid of customers and months.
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
outcomes as (
    select order_id, customer_id, order_date, date_trunc('month', order_date)::date as month, status,
           coalesce(status = 'delivered', false) as completed,
           coalesce(status = 'delivered', false) and n_payments > 0 as successful,
           case when status = 'delivered' then amount else 0 end as revenue
    from with_amount
),
monthly as (select customer_id, month, sum(revenue) as r from outcomes group by all having sum(revenue) > 0),
months as (
    select unnest(generate_series((select min(month) from monthly), date '2025-01-01', interval 1 month))::date as month
),
grid as (
    select m.month, c.customer_id, coalesce(r, 0) as r, c.first
    from months m cross join (select customer_id, min(month) as first from monthly group by 1) c
    left join monthly using (month, customer_id)
),
compared as (select *, coalesce(lag(r) over (partition by customer_id order by month), 0) as p from grid)
select month,
       sum(r)::decimal(38, 2) as total_revenue,
       sum(case when month = first then r else 0 end)::decimal(38, 2) as new_revenue,
       sum(case when p = 0 and month > first then r else 0 end)::decimal(38, 2) as reactivated_revenue,
       sum(case when r > p and p > 0 then r - p else 0 end)::decimal(38, 2) as expansion_revenue,
       sum(case when p > r and r > 0 then p - r else 0 end)::decimal(38, 2) as contraction_revenue,
       sum(case when r = 0 then p else 0 end)::decimal(38, 2) as churned_revenue,
       count(*) filter (p > 0 and r = 0) as churned_customers,
       (count(*) filter (p > 0 and r = 0))::double / nullif(count(*) filter (p > 0), 0) as churn_rate
from compared group by month
