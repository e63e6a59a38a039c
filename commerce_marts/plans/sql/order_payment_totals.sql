-- Per-order payment totals over distinct, complete, non-negative-or-unknown payments.
with payments as (
    select distinct * from raw_payments
    where id is not null and order_id is not null and created_at is not null
      and (amount is null or amount > 0)
)
select
    order_id,
    cast(sum(cast(amount as decimal(18, 0)) * 0.01) as decimal(38, 2)) as total_order_amount,
    count(*) as payment_count,
    count(distinct payment_method) as distinct_payment_methods,
    coalesce(string_agg(distinct payment_method, ', ' order by payment_method), '') as payment_methods_used,
    cast(sum(case when payment_method in ('credit_card', 'debit_card') then cast(amount as decimal(18, 0)) * 0.01 else 0 end) as decimal(38, 2)) as card_payment_amount,
    cast(sum(case when payment_method = 'gift_card' then cast(amount as decimal(18, 0)) * 0.01 else 0 end) as decimal(38, 2)) as gift_card_amount,
    cast(sum(case when payment_method = 'bank_transfer' then cast(amount as decimal(18, 0)) * 0.01 else 0 end) as decimal(38, 2)) as bank_transfer_amount,
    cast(sum(case when payment_method = 'coupon' then cast(amount as decimal(18, 0)) * 0.01 else 0 end) as decimal(38, 2)) as coupon_amount,
    min(created_at) as first_payment_at,
    max(created_at) as last_payment_at
from payments
group by order_id
