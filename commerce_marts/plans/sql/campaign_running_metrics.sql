-- Running spend and conversions and seven-row moving means per campaign-day row.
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
)
select
    md5(cast(d.campaign_id as varchar) || '-' || strftime(d.spend_date, '%Y-%m-%d')) as performance_id,
    d.campaign_id,
    d.spend_date,
    d.daily_spend,
    cast(sum(d.daily_spend) over (w rows between unbounded preceding and current row) as decimal(38, 2)) as cumulative_spend,
    sum(d.daily_conversions) over (w rows between unbounded preceding and current row) as cumulative_conversions,
    avg(cast(d.daily_spend as double)) over (w rows between 6 preceding and current row) as spend_7day_moving_avg,
    avg(cast(d.ctr as double)) over (w rows between 6 preceding and current row) as ctr_7day_moving_avg
from daily d
where d.campaign_id in (select campaign_id from campaigns)
window w as (partition by d.campaign_id order by d.spend_date, d.daily_spend, d.daily_impressions, d.daily_clicks, d.daily_conversions)
