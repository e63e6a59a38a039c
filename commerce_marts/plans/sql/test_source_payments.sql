-- The declared assertions on raw payments.
with report as (
select 'raw_payments' as table_name, 'id' as column_name, 'unique' as test_name, (select count(*) from (select id from raw_payments where id is not null group by id having count(*) > 1)) as failures
union all
select 'raw_payments' as table_name, 'id' as column_name, 'not_null' as test_name, (select count(*) from raw_payments where id is null) as failures
union all
select 'raw_payments' as table_name, 'order_id' as column_name, 'not_null' as test_name, (select count(*) from raw_payments where order_id is null) as failures
union all
select 'raw_payments' as table_name, 'order_id' as column_name, 'relationships' as test_name, (select count(*) from raw_payments where order_id is not null and order_id not in (select id from raw_orders where id is not null)) as failures
union all
select 'raw_payments' as table_name, 'payment_method' as column_name, 'accepted_values' as test_name, (select count(distinct payment_method) from raw_payments where payment_method is not null and payment_method not in ('credit_card', 'debit_card', 'gift_card', 'bank_transfer', 'coupon', 'cash')) as failures
union all
select 'raw_payments' as table_name, 'amount' as column_name, 'not_null' as test_name, (select count(*) from raw_payments where amount is null) as failures
union all
select 'raw_payments' as table_name, 'amount' as column_name, 'between' as test_name, (select count(*) from raw_payments where amount is not null and (amount < 0 or amount > 1000000)) as failures
union all
select 'raw_payments' as table_name, 'created_at' as column_name, 'not_null' as test_name, (select count(*) from raw_payments where created_at is null) as failures
)
select table_name, column_name, test_name, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' else 'fail' end as status
from report
