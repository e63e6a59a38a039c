-- Monthly order counts per status as received, over clean current orders.
with current_versions as (
    select * from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
)
select cast(date_trunc('month', order_date) as date) as order_month_date, status as order_status, count(*) as orders
from current_versions
where customer_id is not null and order_date between date '2020-01-01' and date '2025-01-31'
group by 1, 2
