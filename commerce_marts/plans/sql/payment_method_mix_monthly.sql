-- Monthly payment counts and dollars per method category with each category's share of the month.
with payments as (
    select distinct * from raw_payments
    where id is not null and order_id is not null and created_at is not null
      and (amount is null or amount > 0)
),
categorised as (
    select
        cast(date_trunc('month', created_at) as date) as payment_month,
        case
            when payment_method in ('credit_card', 'debit_card') then 'Card Payment'
            when payment_method = 'gift_card' then 'Gift Card'
            when payment_method = 'bank_transfer' then 'Bank Transfer'
            when payment_method = 'coupon' then 'Coupon/Discount'
            when payment_method = 'cash' then 'Cash'
            else 'Other'
        end as payment_method_category,
        cast(amount as decimal(18, 0)) * 0.01 as dollars
    from payments
),
agg as (
    select payment_month, payment_method_category, count(*) as payment_count,
           cast(sum(dollars) as decimal(38, 2)) as total_amount_usd
    from categorised group by 1, 2
)
select *,
    case when sum(total_amount_usd) over (partition by payment_month) <> 0
         then cast(total_amount_usd as double) / cast(sum(total_amount_usd) over (partition by payment_month) as double)
    end as share_of_month
from agg
