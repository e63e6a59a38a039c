-- Age of each source's newest row at 2025-02-01 06:00 and its status.
with newest as (
    select 'raw_customers' as source_name, 'updated_at' as loaded_at_column, max(updated_at) as max_loaded_at, 6 as warn_after_hours, 12 as error_after_hours from raw_customers
    union all
    select 'raw_orders', 'updated_at', max(updated_at), 3, 6 from raw_orders
    union all
    select 'raw_payments', 'created_at', max(created_at), 1, 3 from raw_payments
    union all
    select 'raw_campaigns', 'updated_at', max(updated_at), 24, 48 from raw_campaigns
    union all
    select 'raw_ad_spend', 'date', cast(max(date) as timestamp), 24, 48 from raw_ad_spend
),
aged as (
    select *, date_diff('microsecond', max_loaded_at, timestamp '2025-02-01 06:00:00') / 3600000000.0 as age_hours from newest
)
select source_name, loaded_at_column, max_loaded_at, age_hours, warn_after_hours, error_after_hours,
       case when age_hours is null then 'error'
            when age_hours > error_after_hours then 'error'
            when age_hours > warn_after_hours then 'warn'
            else 'pass' end as status
from aged
