-- Payment statistics and fixed-share allocations per clean current order with a clean payment.
with current_versions as (
    select * from raw_orders
    where id is not null
    qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
),
orders as (
    select id as order_id, status
    from current_versions
    where customer_id is not null and order_date between date '2020-01-01' and date '2025-01-31'
),
payments as (
    select distinct *,
        case
            when payment_method in ('credit_card', 'debit_card') then 'Card Payment'
            when payment_method = 'gift_card' then 'Gift Card'
            when payment_method = 'bank_transfer' then 'Bank Transfer'
            when payment_method = 'coupon' then 'Coupon/Discount'
            when payment_method = 'cash' then 'Cash'
            else 'Other'
        end as category,
        cast(amount as decimal(18, 0)) * 0.01 as dollars
    from raw_payments
    where id is not null and order_id is not null and created_at is not null and (amount is null or amount > 0)
),
stats as (
    select
        p.order_id,
        max(o.status) as status,
        count(*) as payment_count,
        cast(sum(p.dollars) as decimal(38, 2)) as total_payment_amount,
        cast(sum(p.dollars) as double) / count(p.dollars) as avg_payment_amount,
        cast(min(p.dollars) as decimal(18, 2)) as min_payment_amount,
        cast(max(p.dollars) as decimal(18, 2)) as max_payment_amount,
        count(distinct p.category) as distinct_payment_categories,
        date_diff('minute', min(p.created_at), max(p.created_at)) as payment_window_minutes,
        bool_or(p.payment_method in ('credit_card', 'debit_card')) as used_card,
        bool_or(p.payment_method = 'gift_card') as used_gift_card,
        bool_or(p.payment_method = 'coupon') as used_coupon
    from payments p join orders o using (order_id)
    group by p.order_id
)
select
    order_id,
    payment_count,
    total_payment_amount,
    avg_payment_amount,
    min_payment_amount,
    max_payment_amount,
    distinct_payment_categories,
    payment_window_minutes,
    payment_count > 1 as is_split_payment_order,
    coalesce(status = 'delivered', false) as is_fully_paid_order,
    cast(case when coalesce(used_card, false) then round(total_payment_amount * 0.8, 2) else 0 end as decimal(38, 2)) as card_payment_amount,
    cast(case when coalesce(used_gift_card, false) then round(total_payment_amount * 0.1, 2) else 0 end as decimal(38, 2)) as gift_card_payment_amount,
    cast(case when coalesce(used_coupon, false) then round(total_payment_amount * 0.1, 2) else 0 end as decimal(38, 2)) as coupon_payment_amount,
    cast(0 as decimal(38, 2)) as bank_transfer_payment_amount
from stats
