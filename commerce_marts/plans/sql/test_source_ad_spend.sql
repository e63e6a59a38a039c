-- The declared assertions on raw ad spend.
with report as (
select 'raw_ad_spend' as table_name, 'campaign_id' as column_name, 'not_null' as test_name, (select count(*) from raw_ad_spend where campaign_id is null) as failures
union all
select 'raw_ad_spend' as table_name, 'campaign_id' as column_name, 'relationships' as test_name, (select count(*) from raw_ad_spend where campaign_id is not null and campaign_id not in (select campaign_id from raw_campaigns where campaign_id is not null)) as failures
union all
select 'raw_ad_spend' as table_name, 'date' as column_name, 'not_null' as test_name, (select count(*) from raw_ad_spend where date is null) as failures
union all
select 'raw_ad_spend' as table_name, 'spend' as column_name, 'not_null' as test_name, (select count(*) from raw_ad_spend where spend is null) as failures
union all
select 'raw_ad_spend' as table_name, 'spend' as column_name, 'between' as test_name, (select count(*) from raw_ad_spend where spend is not null and (spend < 0 or spend > 100000)) as failures
union all
select 'raw_ad_spend' as table_name, 'impressions' as column_name, 'not_null' as test_name, (select count(*) from raw_ad_spend where impressions is null) as failures
union all
select 'raw_ad_spend' as table_name, 'impressions' as column_name, 'between' as test_name, (select count(*) from raw_ad_spend where impressions is not null and (impressions < 0 or impressions > 10000000)) as failures
union all
select 'raw_ad_spend' as table_name, 'clicks' as column_name, 'not_null' as test_name, (select count(*) from raw_ad_spend where clicks is null) as failures
union all
select 'raw_ad_spend' as table_name, 'clicks' as column_name, 'between' as test_name, (select count(*) from raw_ad_spend where clicks is not null and (clicks < 0 or clicks > 1000000)) as failures
union all
select 'raw_ad_spend' as table_name, 'conversions' as column_name, 'not_null' as test_name, (select count(*) from raw_ad_spend where conversions is null) as failures
union all
select 'raw_ad_spend' as table_name, 'conversions' as column_name, 'between' as test_name, (select count(*) from raw_ad_spend where conversions is not null and (conversions < 0 or conversions > 100000)) as failures
)
select table_name, column_name, test_name, cast(failures as bigint) as failures,
       case when failures = 0 then 'pass' else 'fail' end as status
from report
