-- Monthly spend, reach and funnel rates per channel category.
with campaigns as (
    select
        campaign_id, campaign_name, budget as campaign_budget, start_date, end_date,
        case
            when channel in ('search', 'display') then 'Paid Advertising'
            when channel = 'social' then 'Social Media'
            when channel = 'email' then 'Email Marketing'
            when channel = 'direct' then 'Direct Traffic'
            when channel = 'referral' then 'Referral Traffic'
            else 'Other'
        end as channel_category
    from raw_campaigns
    where campaign_id is not null and campaign_name is not null and channel is not null
      and start_date is not null and start_date >= date '2020-01-01'
),
daily as (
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
),
joined as (
    select c.channel_category, cast(date_trunc('month', d.spend_date) as date) as spend_month, d.*
    from daily d join campaigns c using (campaign_id)
),
agg as (
    select channel_category, spend_month, count(distinct campaign_id) as campaigns,
           cast(sum(daily_spend) as decimal(38, 2)) as total_spend, sum(daily_impressions) as total_impressions,
           sum(daily_clicks) as total_clicks, sum(daily_conversions) as total_conversions
    from joined group by 1, 2
)
select *,
    case when total_impressions <> 0 then cast(total_clicks as double) / total_impressions end as click_through_rate,
    case when total_clicks <> 0 then cast(total_conversions as double) / total_clicks end as conversion_rate,
    case when total_conversions <> 0 then cast(total_spend as double) / total_conversions end as cost_per_conversion
from agg
