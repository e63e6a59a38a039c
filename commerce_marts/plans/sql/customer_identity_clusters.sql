-- Connected groups of customer records linked by a shared email, or by full name and sign-up day.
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
)
select customer_id, cluster_id, count(*) over (partition by cluster_id) as cluster_size
from clusters
