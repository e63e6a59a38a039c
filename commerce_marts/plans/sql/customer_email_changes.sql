-- Customers whose email changed between consecutive versions of their type-2 history.
with batch_rows as (
    select distinct id, first_name, last_name, email, created_at, updated_at, extracted_at
    from customer_extracts
    where id is not null and updated_at is not null
),
ranked as (
    select *, max(updated_at) over (partition by id order by extracted_at rows between unbounded preceding and 1 preceding) as prior_max
    from batch_rows
),
versions as (
    select id, email, updated_at as valid_from from ranked where prior_max is null or updated_at > prior_max
),
steps as (
    select id, email, valid_from,
           row_number() over (partition by id order by valid_from) as v,
           lag(email) over (partition by id order by valid_from) as previous
    from versions
),
per_id as (
    select id, count(*) as versions,
           count(*) filter (where v > 1 and email is distinct from previous) as email_changes,
           arg_min_null(email, valid_from) as first_email,
           arg_max_null(email, valid_from) as current_email
    from steps group by id
)
select * from per_id where email_changes > 0
