-- The declared assertions on raw customers.
with report as (
select 'raw_customers' as table_name, 'id' as column_name, 'unique' as test_name, (select count(*) from (select id from raw_customers where id is not null group by id having count(*) > 1)) as failures
union all
select 'raw_customers' as table_name, 'id' as column_name, 'not_null' as test_name, (select count(*) from raw_customers where id is null) as failures
union all
select 'raw_customers' as table_name, 'first_name' as column_name, 'not_null' as test_name, (select count(*) from raw_customers where first_name is null) as failures
union all
select 'raw_customers' as table_name, 'last_name' as column_name, 'not_null' as test_name, (select count(*) from raw_customers where last_name is null) as failures
union all
select 'raw_customers' as table_name, 'email' as column_name, 'unique' as test_name, (select count(*) from (select email from raw_customers where email is not null group by email having count(*) > 1)) as failures
union all
select 'raw_customers' as table_name, 'email' as column_name, 'not_null' as test_name, (select count(*) from raw_customers where email is null) as failures
union all
select 'raw_customers' as table_name, 'created_at' as column_name, 'not_null' as test_name, (select count(*) from raw_customers where created_at is null) as failures
)
select table_name, column_name, test_name, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' else 'fail' end as status
from report
