-- Distinct complete payments with a positive or unknown amount.
with distinct_payments as (
    select distinct * from raw_payments
    where id is not null and order_id is not null and created_at is not null
      and (amount is null or amount > 0)
)
select
    id as payment_id,
    order_id,
    payment_method,
    amount as amount_cents,
    cast(amount / 100 as decimal(18, 2)) as amount_usd,
    created_at as payment_created_at,
    case
        when payment_method in ('credit_card', 'debit_card') then 'Card Payment'
        when payment_method = 'gift_card' then 'Gift Card'
        when payment_method = 'bank_transfer' then 'Bank Transfer'
        when payment_method = 'coupon' then 'Coupon/Discount'
        when payment_method = 'cash' then 'Cash'
        else 'Other'
    end as payment_method_category,
    coalesce(amount <= 0, false) as is_invalid_amount_flag,
    (payment_method is null or payment_method = '') as is_missing_method_flag,
    case
        when amount < 2500 then 'Small'
        when amount < 10000 then 'Medium'
        when amount < 50000 then 'Large'
        else 'Extra Large'
    end as payment_amount_tier,
    year(created_at) as payment_year,
    month(created_at) as payment_month,
    quarter(created_at) as payment_quarter,
    day(created_at) as payment_day,
    hour(created_at) as payment_hour
from distinct_payments
