-- Valid campaigns with status on 2025-01-31, duration, channel category, budget tier, start parts.
select
    campaign_id,
    campaign_name,
    channel as marketing_channel,
    start_date as campaign_start_date,
    end_date as campaign_end_date,
    budget as campaign_budget,
    created_at as campaign_created_at,
    updated_at as campaign_updated_at,
    case
        when end_date is null then 'Active'
        when end_date < date '2025-01-31' then 'Ended'
        when start_date > date '2025-01-31' then 'Scheduled'
        else 'Active'
    end as campaign_status,
    date_diff('day', start_date, coalesce(end_date, date '2025-01-31')) as campaign_duration_days,
    case
        when channel in ('search', 'display') then 'Paid Advertising'
        when channel = 'social' then 'Social Media'
        when channel = 'email' then 'Email Marketing'
        when channel = 'direct' then 'Direct Traffic'
        when channel = 'referral' then 'Referral Traffic'
        else 'Other'
    end as channel_category,
    case
        when budget < 1000 then 'Small Budget'
        when budget < 10000 then 'Medium Budget'
        when budget < 100000 then 'Large Budget'
        else 'Enterprise Budget'
    end as budget_tier,
    year(start_date) as campaign_start_year,
    month(start_date) as campaign_start_month,
    quarter(start_date) as campaign_start_quarter
from raw_campaigns
where campaign_id is not null and campaign_name is not null and channel is not null
  and start_date is not null and start_date >= date '2020-01-01'
