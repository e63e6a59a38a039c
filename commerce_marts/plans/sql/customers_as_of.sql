-- Each customer's record as it was at 2023-06-30 23:59:59, from the type-2 history.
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
),
history as (
    select id, first_name, last_name, email, created_at, updated_at, updated_at as valid_from,
           lead(updated_at) over (partition by id order by extracted_at) as valid_to
    from accepted
)
select id, first_name, last_name, email, created_at, updated_at, valid_from
from history
where valid_from <= timestamp '2023-06-30 23:59:59'
  and (valid_to is null or valid_to > timestamp '2023-06-30 23:59:59')
