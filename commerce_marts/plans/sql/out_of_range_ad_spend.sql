-- Ad spend metric values outside their declared ranges.
select campaign_id, date, 'spend' as metric, cast(spend as decimal(38, 2)) as value from raw_ad_spend where spend < 0 or spend > 100000
union all
select campaign_id, date, 'impressions', cast(impressions as decimal(38, 2)) from raw_ad_spend where impressions < 0 or impressions > 10000000
union all
select campaign_id, date, 'clicks', cast(clicks as decimal(38, 2)) from raw_ad_spend where clicks < 0 or clicks > 1000000
union all
select campaign_id, date, 'conversions', cast(conversions as decimal(38, 2)) from raw_ad_spend where conversions < 0 or conversions > 100000
