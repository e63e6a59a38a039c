-- One record per person (cluster of linked customer records) with the orders and value of all its accounts.
with recursive keys as (
    select
        id,
        case when lower(trim(email)) <> '' and strpos(lower(trim(email)), '@') > 0 then lower(trim(email)) end as email_key,
        case when first_name is not null and last_name is not null and created_at is not null
             then lower(trim(first_name || ' ' || last_name)) || '|' || cast(cast(created_at as date) as varchar) end as name_key
    from raw_customers
),
edges as (
    select a.id as src, b.id as dst from keys a join keys b on a.email_key = b.email_key and a.id <> b.id
    union
    select a.id, b.id from keys a join keys b on a.name_key = b.name_key and a.id <> b.id
),
reach(v, r) as (
    select src, src from edges
    union
    select reach.v, edges.dst from reach join edges on edges.src = reach.r
),
clusters as (
    select v as customer_id, min(r) as cluster_id from reach group by v
),
current_orders as (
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
),
records as (
    select c.*, coalesce(k.cluster_id, c.id) as person_id, s.total_orders, s.completed_orders, s.lifetime_value, s.last_order_date
    from raw_customers c
    left join clusters k on k.customer_id = c.id
    left join per_customer s on s.customer_id = c.id
),
merged as (
    select
        person_id,
        count(*) as record_count,
        first(first_name order by updated_at desc nulls last, id) filter (where trim(first_name) <> '') as first_name,
        first(last_name order by updated_at desc nulls last, id) filter (where trim(last_name) <> '') as last_name,
        first(email order by updated_at desc nulls last, id) filter (where trim(email) <> '') as email,
        min(created_at) as created_at,
        cast(coalesce(sum(total_orders), 0) as bigint) as total_orders,
        cast(coalesce(sum(completed_orders), 0) as bigint) as completed_orders,
        cast(coalesce(sum(lifetime_value), 0) as decimal(38, 2)) as lifetime_value,
        max(last_order_date) as last_order_date
    from records
    group by person_id
)
select *,
       case when lifetime_value >= 1000 then 'High Value'
            when lifetime_value >= 500 then 'Medium Value'
            when lifetime_value >= 100 then 'Low Value'
            else 'Minimal Value' end as customer_value_tier
from merged
