-- Billed against paid dollars per current order.
with current_orders as (
    select * from raw_orders where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
),
billed as (select order_id, sum(amount) as cents from (select distinct * from raw_order_items) group by 1),
paid as (select order_id, sum(amount) as cents, count(*) as n from (select distinct * from raw_payments) group by 1),
sums as (
    select o.id as order_id, o.status as order_status,
           (coalesce(b.cents, 0) * 0.01)::decimal(38, 2) as billed_amount,
           (coalesce(p.cents, 0) * 0.01)::decimal(38, 2) as paid_amount, n
    from current_orders o left join billed b on b.order_id = o.id left join paid p on p.order_id = o.id
    where o.customer_id is not null and o.order_date between date '2020-01-01' and date '2025-01-31'
)
select order_id, order_status, billed_amount, paid_amount, billed_amount - paid_amount as balance,
       case when billed_amount = paid_amount then 'Settled' when billed_amount < paid_amount then 'Overpaid'
            when n is null then 'Unpaid' else 'Underpaid' end as payment_state
from sums
