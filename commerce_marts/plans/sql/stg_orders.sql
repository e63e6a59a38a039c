-- Current version of each order inside 2020-01-01 .. 2025-01-31 with flags and calendar parts.
with current_versions as (
    select *
    from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
)
select
    id as order_id,
    customer_id,
    order_date,
    status as order_status,
    created_at as order_created_at,
    updated_at as order_updated_at,
    coalesce(status = 'delivered', false) as is_completed_order,
    coalesce(status in ('cancelled', 'returned'), false) as is_cancelled_order,
    coalesce(status in ('pending', 'processing'), false) as is_pending_order,
    year(order_date) as order_year,
    month(order_date) as order_month,
    quarter(order_date) as order_quarter,
    day(order_date) as order_day,
    dayofweek(order_date) + 1 as order_day_of_week,
    cast(date_trunc('month', order_date) as date) as order_month_date,
    cast(date_trunc('quarter', order_date) as date) as order_quarter_date,
    cast(date_trunc('week', order_date) as date) as order_week_date,
    case when dayofweek(order_date) in (0, 6) then 'Weekend' else 'Weekday' end as order_day_type,
    case
        when hour(created_at) between 6 and 11 then 'Morning'
        when hour(created_at) between 12 and 17 then 'Afternoon'
        when hour(created_at) between 18 and 22 then 'Evening'
        else 'Night'
    end as order_time_of_day
from current_versions
where customer_id is not null
  and order_date is not null
  and order_date between date '2020-01-01' and date '2025-01-31'
