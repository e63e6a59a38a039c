-- Raw order rows set aside by the cleaning, with the reason.
with numbered as (
    select *, row_number() over (partition by id order by updated_at desc nulls last) as rn from raw_orders
)
select id, customer_id, order_date, status, updated_at,
       case when rn > 1 then 'superseded'
            when customer_id is null then 'missing_customer_id'
            when order_date is null then 'missing_order_date'
            when order_date < date '2020-01-01' then 'before_start'
            when order_date > date '2025-01-31' then 'after_as_of'
       end as reason
from numbered
where rn > 1 or customer_id is null or order_date is null
   or order_date < date '2020-01-01' or order_date > date '2025-01-31'
