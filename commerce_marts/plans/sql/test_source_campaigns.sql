-- The declared assertions on raw campaigns.
with report as (
select 'raw_campaigns' as table_name, 'campaign_id' as column_name, 'unique' as test_name, (select count(*) from (select campaign_id from raw_campaigns where campaign_id is not null group by campaign_id having count(*) > 1)) as failures
union all
select 'raw_campaigns' as table_name, 'campaign_id' as column_name, 'not_null' as test_name, (select count(*) from raw_campaigns where campaign_id is null) as failures
union all
select 'raw_campaigns' as table_name, 'campaign_name' as column_name, 'not_null' as test_name, (select count(*) from raw_campaigns where campaign_name is null) as failures
union all
select 'raw_campaigns' as table_name, 'channel' as column_name, 'not_null' as test_name, (select count(*) from raw_campaigns where channel is null) as failures
union all
select 'raw_campaigns' as table_name, 'channel' as column_name, 'accepted_values' as test_name, (select count(distinct channel) from raw_campaigns where channel is not null and channel not in ('email', 'social', 'search', 'display', 'direct', 'referral')) as failures
union all
select 'raw_campaigns' as table_name, 'start_date' as column_name, 'not_null' as test_name, (select count(*) from raw_campaigns where start_date is null) as failures
union all
select 'raw_campaigns' as table_name, 'budget' as column_name, 'between' as test_name, (select count(*) from raw_campaigns where budget is not null and (budget < 0 or budget > 1000000)) as failures
)
select table_name, column_name, test_name, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' else 'fail' end as status
from report
