-- The company's key figures per month.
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
campaigns as (
    select campaign_id, channel from raw_campaigns
    where campaign_id is not null and campaign_name is not null and channel is not null and start_date >= date '2020-01-01'
),
spend as (
    select s.campaign_id, s.date, s.spend from raw_ad_spend s join campaigns using (campaign_id)
    where s.date between date '2020-01-01' and date '2025-01-31'
      and spend >= 0 and impressions >= 0 and clicks >= 0 and conversions >= 0
      and conversions <= clicks and clicks <= impressions
),
months as (select unnest(generate_series(date '2020-01-01', date '2025-01-01', interval 1 month))::date as month),
o as (
    select month, count(distinct customer_id) filter (completed) as active, count(*) as orders,
           count(*) filter (completed) as completed, count(*) filter (successful) as successful, sum(revenue) as revenue
    from outcomes group by 1
),
c as (select date_trunc('month', created_at)::date as month, count(*) as joined from raw_customers where id is not null group by 1),
s as (select date_trunc('month', date)::date as month, sum(spend) as spend from spend group by 1),
f as (
    select month, coalesce(joined, 0) as joined, coalesce(active, 0) as active, coalesce(orders, 0) as orders,
           coalesce(completed, 0) as completed, coalesce(successful, 0) as successful,
           coalesce(revenue, 0)::decimal(38, 2) as revenue, coalesce(spend, 0)::decimal(38, 2) as spend
    from months left join o using (month) left join c using (month) left join s using (month)
)
select month, joined as new_customers, active as active_customers, orders, completed as completed_orders,
       completed::double / nullif(orders, 0) as order_completion_rate,
       successful::double / nullif(completed, 0) as payment_success_rate,
       revenue as recognized_revenue,
       revenue::double / nullif(completed, 0) as average_order_value,
       (revenue - lag(revenue) over (order by month))::double / nullif(lag(revenue) over (order by month), 0)::double * 100 as revenue_growth_rate,
       spend as ad_spend,
       revenue::double / nullif(spend::double, 0) as return_on_ad_spend,
       spend::double / nullif(joined, 0) as cost_per_new_customer
from f
