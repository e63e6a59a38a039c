-- Distinct payments per clock hour with their dollars.
with payments as (
    select distinct * from raw_payments where created_at is not null
)
select
    date_trunc('hour', created_at) as window_start,
    date_trunc('hour', created_at) + interval 1 hour as window_end,
    count(*) as payment_count,
    cast(sum(cast(amount as decimal(18, 0)) * 0.01) as decimal(38, 2)) as total_amount_usd
from payments
group by 1, 2
