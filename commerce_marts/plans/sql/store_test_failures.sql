-- Failing raw payment rows with the row-level rule each breaks.
with dup as (select id from raw_payments where id is not null group by id having count(*) > 1)
select 'id_not_null' as rule_name, id, order_id, payment_method, amount, created_at from raw_payments where id is null
union all
select 'id_unique', id, order_id, payment_method, amount, created_at from raw_payments where id in (select id from dup)
union all
select 'order_id_not_null', id, order_id, payment_method, amount, created_at from raw_payments where order_id is null
union all
select 'order_id_relationships', id, order_id, payment_method, amount, created_at from raw_payments p
where order_id is not null and not exists (select 1 from raw_orders o where o.id = p.order_id)
union all
select 'payment_method_accepted_values', id, order_id, payment_method, amount, created_at from raw_payments
where payment_method is not null and payment_method not in ('credit_card', 'debit_card', 'gift_card', 'bank_transfer', 'coupon', 'cash')
union all
select 'amount_not_null', id, order_id, payment_method, amount, created_at from raw_payments where amount is null
union all
select 'amount_between', id, order_id, payment_method, amount, created_at from raw_payments where amount < 0 or amount > 1000000
union all
select 'created_at_not_null', id, order_id, payment_method, amount, created_at from raw_payments where created_at is null
