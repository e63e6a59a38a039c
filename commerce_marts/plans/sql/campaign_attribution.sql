-- Orders attributed to the last campaign touch within 30 days, against spend, per campaign and day.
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
touches as (
    select distinct customer_id, campaign_id, touched_at from raw_campaign_touches join campaigns using (campaign_id)
    where customer_id is not null and touched_at is not null
),
attributed as (
    select o.order_id, o.order_date, o.revenue, t.campaign_id
    from outcomes o join current_orders c on c.id = o.order_id
    join touches t on t.customer_id = o.customer_id
        and t.touched_at <= c.created_at and t.touched_at >= c.created_at - interval 720 hours
    qualify row_number() over (partition by o.order_id order by t.touched_at desc, t.campaign_id) = 1
),
earned as (select campaign_id, order_date as day, count(*) as n, sum(revenue) as revenue from attributed group by all),
spent as (select campaign_id, date as day, sum(spend) as spend from spend group by all)
select campaign_id, day as activity_date, channel as marketing_channel, coalesce(n, 0) as attributed_orders,
       coalesce(revenue, 0)::decimal(38, 2) as attributed_revenue, coalesce(spend, 0)::decimal(38, 2) as ad_spend,
       coalesce(revenue, 0)::double / nullif(coalesce(spend, 0)::double, 0) as return_on_ad_spend
from earned full join spent using (campaign_id, day) join campaigns using (campaign_id)
