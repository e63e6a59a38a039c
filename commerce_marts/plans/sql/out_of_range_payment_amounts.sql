-- Payment rows with an amount outside 0 to 1,000,000 cents.
select id, order_id, amount from raw_payments where amount < 0 or amount > 1000000
