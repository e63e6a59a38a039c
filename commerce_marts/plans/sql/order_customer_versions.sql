-- Current orders with the customer version (from the change batches) that was valid when they were placed.
with ranked as (
    select *, max(updated_at) over (partition by id order by extracted_at rows between unbounded preceding and 1 preceding) as prior_max
    from (select distinct * from customer_extracts where updated_at is not null)
),
versions as (
    select *, updated_at as valid_from, lead(updated_at) over (partition by id order by extracted_at) as valid_to
    from ranked
    where prior_max is null or updated_at > prior_max
),
current_orders as (
    select *
    from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
)
select o.id as order_id, o.customer_id, o.order_date, o.created_at as order_created_at, v.valid_from, v.first_name, v.last_name, v.email
from current_orders o
left join versions v
    on v.id = o.customer_id and v.valid_from <= o.created_at and (v.valid_to is null or v.valid_to > o.created_at)
where o.customer_id is not null
  and o.order_date between date '2020-01-01' and date '2025-01-31'
