-- Per-campaign totals over every delivered spend row.
select
    campaign_id,
    cast(sum(spend) as decimal(38, 2)) as total_spend,
    sum(impressions) as total_impressions,
    sum(clicks) as total_clicks,
    sum(conversions) as total_conversions,
    count(*) as row_count,
    max(date) as last_date
from raw_ad_spend
group by campaign_id
