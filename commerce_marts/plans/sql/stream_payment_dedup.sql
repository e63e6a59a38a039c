-- One row per distinct payment event (repeated deliveries are identical copies).
select distinct id, order_id, payment_method, amount, created_at from raw_payments
