-- Every payment row with whether it is accepted and the first rule it breaks.
with checked as (
    select id, order_id, payment_method, amount, created_at,
        case
            when order_id is null then 'missing_order_id'
            when created_at is null then 'missing_created_at'
            when amount is null then 'missing_amount'
            when amount < 0 or amount > 1000000 then 'amount_out_of_range'
            when payment_method is not null
                 and payment_method not in ('credit_card', 'debit_card', 'gift_card', 'bank_transfer', 'coupon', 'cash')
                then 'unknown_method'
        end as reason
    from raw_payments
)
select id, order_id, payment_method, amount, created_at, reason is null as accepted, reason from checked
