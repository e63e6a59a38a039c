-- Per-campaign counts of high-CTR, high-conversion and high-spend days.
with daily as (
    select
        campaign_id, date as spend_date, spend as daily_spend, impressions as daily_impressions,
        clicks as daily_clicks, conversions as daily_conversions,
        case when impressions > 0 then ((2 * clicks * 10000 + impressions) // (2 * impressions)) / 10000.0 else 0 end as ctr,
        case when clicks > 0 then ((2 * conversions * 10000 + clicks) // (2 * clicks)) / 10000.0 else 0 end as cvr,
        (impressions > 0 and clicks * 100 > impressions * 5) as high_ctr,
        (clicks > 0 and conversions * 10 > clicks) as high_cvr,
        spend > 100 as high_spend
    from raw_ad_spend
    where campaign_id is not null and date is not null
      and date between date '2020-01-01' and date '2025-01-31'
      and spend >= 0 and impressions >= 0 and clicks >= 0 and conversions >= 0
      and conversions <= clicks and clicks <= impressions
)
select campaign_id, count(*) as days, count(*) filter (where high_ctr) as high_ctr_days,
       count(*) filter (where high_cvr) as high_conversion_days, count(*) filter (where high_spend) as high_spend_days
from daily group by campaign_id
