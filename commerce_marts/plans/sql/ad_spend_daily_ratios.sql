-- Funnel ratios of consistent spend rows, rounded half-up with integer arithmetic.
with rows_kept as (
    select *, cast(round(spend * 100) as bigint) as spend_cents
    from raw_ad_spend
    where campaign_id is not null and date is not null
      and date between date '2020-01-01' and date '2025-01-31'
      and spend >= 0 and impressions >= 0 and clicks >= 0 and conversions >= 0
      and conversions <= clicks and clicks <= impressions
)
select
    campaign_id,
    date as spend_date,
    spend as daily_spend,
    impressions as daily_impressions,
    clicks as daily_clicks,
    conversions as daily_conversions,
    cast(case when impressions > 0 then ((2 * clicks * 10000 + impressions) // (2 * impressions)) / 10000.0 else 0 end as decimal(10, 4)) as click_through_rate,
    cast(case when clicks > 0 then ((2 * conversions * 10000 + clicks) // (2 * clicks)) / 10000.0 else 0 end as decimal(10, 4)) as conversion_rate,
    cast(case when clicks > 0 then ((2 * spend_cents + clicks) // (2 * clicks)) / 100.0 else 0 end as decimal(18, 2)) as cost_per_click,
    cast(case when conversions > 0 then ((2 * spend_cents + conversions) // (2 * conversions)) / 100.0 else 0 end as decimal(18, 2)) as cost_per_conversion,
    cast(case when impressions > 0 then ((2000 * spend_cents + impressions) // (2 * impressions)) / 100.0 else 0 end as decimal(18, 2)) as cost_per_thousand_impressions,
    (impressions > 0 and clicks * 100 > impressions * 5) as is_high_ctr_day,
    (clicks > 0 and conversions * 10 > clicks) as is_high_conversion_day,
    spend > 100 as is_high_spend_day
from rows_kept
