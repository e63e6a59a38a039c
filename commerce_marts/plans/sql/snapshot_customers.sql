-- Type-2 history of customers from the change batches: a row opens a version when its
-- updated_at is later than every earlier batch row of the same id.
with batch_rows as (
    select distinct id, first_name, last_name, email, created_at, updated_at, extracted_at
    from customer_extracts
    where id is not null and updated_at is not null
),
ranked as (
    select *, max(updated_at) over (partition by id order by extracted_at rows between unbounded preceding and 1 preceding) as prior_max
    from batch_rows
),
accepted as (
    select * from ranked where prior_max is null or updated_at > prior_max
)
select
    id, first_name, last_name, email, created_at, updated_at,
    updated_at as valid_from,
    lead(updated_at) over (partition by id order by extracted_at) as valid_to,
    md5(cast(id as varchar) || '|' || strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f')) as scd_id
from accepted
