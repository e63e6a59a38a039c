-- The declared assertions on raw orders.
with report as (
select 'raw_orders' as table_name, 'id' as column_name, 'unique' as test_name, (select count(*) from (select id from raw_orders where id is not null group by id having count(*) > 1)) as failures
union all
select 'raw_orders' as table_name, 'id' as column_name, 'not_null' as test_name, (select count(*) from raw_orders where id is null) as failures
union all
select 'raw_orders' as table_name, 'customer_id' as column_name, 'not_null' as test_name, (select count(*) from raw_orders where customer_id is null) as failures
union all
select 'raw_orders' as table_name, 'customer_id' as column_name, 'relationships' as test_name, (select count(*) from raw_orders where customer_id is not null and customer_id not in (select id from raw_customers where id is not null)) as failures
union all
select 'raw_orders' as table_name, 'order_date' as column_name, 'not_null' as test_name, (select count(*) from raw_orders where order_date is null) as failures
union all
select 'raw_orders' as table_name, 'status' as column_name, 'accepted_values' as test_name, (select count(distinct status) from raw_orders where status is not null and status not in ('pending', 'processing', 'shipped', 'delivered', 'returned', 'cancelled')) as failures
union all
select 'raw_orders' as table_name, 'created_at' as column_name, 'not_null' as test_name, (select count(*) from raw_orders where created_at is null) as failures
)
select table_name, column_name, test_name, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' else 'fail' end as status
from report
