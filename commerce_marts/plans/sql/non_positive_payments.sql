-- Payment rows with a zero or negative amount.
select id, amount from raw_payments where amount <= 0
