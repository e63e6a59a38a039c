-- Campaigns whose spend exceeds their budget.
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
per_campaign as (
    select campaign_id, sum(daily_spend) as s, sum(daily_impressions) as i, sum(daily_clicks) as c,
           sum(daily_conversions) as v, count(distinct spend_date) as days, count(*) as n,
           sum(ctr) as ctr_sum, sum(cvr) as cvr_sum
    from daily group by campaign_id
),
totals as (
    select
        c.campaign_id, c.campaign_name, c.campaign_budget,
        cast(coalesce(p.s, 0) as decimal(38, 2)) as total_actual_spend,
        coalesce(p.i, 0) as total_impressions,
        coalesce(p.c, 0) as total_clicks,
        coalesce(p.v, 0) as total_conversions,
        coalesce(p.days, 0) as active_spend_days,
        coalesce(cast(p.s as double) / p.n, 0) as avg_daily_spend,
        coalesce(cast(p.ctr_sum as double) / p.n, 0) as avg_click_through_rate,
        coalesce(cast(p.cvr_sum as double) / p.n, 0) as avg_conversion_rate,
        case when c.campaign_budget > 0 then
            case when p.n > 0 then cast(p.s as double) / cast(c.campaign_budget as double) end
        else 0 end as budget_utilization_rate,
        case
            when p.n > 0 and p.ctr_sum >= 0.05 * p.n then 'High CTR'
            when p.n > 0 and p.ctr_sum >= 0.02 * p.n then 'Medium CTR'
            when p.n > 0 and p.ctr_sum > 0 then 'Low CTR'
            else 'No CTR Data'
        end as ctr_performance_tier,
        case
            when p.n > 0 and p.cvr_sum >= 0.10 * p.n then 'High Conversion'
            when p.n > 0 and p.cvr_sum >= 0.05 * p.n then 'Medium Conversion'
            when p.n > 0 and p.cvr_sum > 0 then 'Low Conversion'
            else 'No Conversion Data'
        end as conversion_performance_tier
    from campaigns c left join per_campaign p using (campaign_id)
)
select campaign_id, campaign_name, campaign_budget, total_actual_spend, budget_utilization_rate,
       cast(total_actual_spend - campaign_budget as decimal(38, 2)) as overspend
from totals
where budget_utilization_rate > 1
order by budget_utilization_rate desc, campaign_id
