-- Status changes between consecutive distinct versions of each order, per (from, to) pair.
with versions as (
    select distinct id, status, updated_at from raw_orders where id is not null
),
steps as (
    select
        lag(status) over (partition by id order by updated_at nulls first, status nulls first) as from_status,
        status as to_status,
        row_number() over (partition by id order by updated_at nulls first, status nulls first) as step
    from versions
)
select from_status, to_status, count(*) as transitions
from steps
where step > 1 and from_status is distinct from to_status
group by 1, 2
