-- Payment method values outside the accepted set.
select payment_method, count(*) as n_rows from raw_payments where payment_method is not null and payment_method not in ('credit_card', 'debit_card', 'gift_card', 'bank_transfer', 'coupon', 'cash') group by payment_method
