-- Days inside each closed campaign's flight without any delivered spend row.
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
flights as (
    select campaign_id, start_date, least(end_date, date '2025-01-31') as flight_end
    from campaigns
    where end_date is not null and end_date >= start_date
),
days as (
    select f.campaign_id, cast(g.d as date) as missing_date
    from flights f, lateral (select unnest(generate_series(f.start_date, f.flight_end, interval 1 day)) as d) g
    where f.start_date <= f.flight_end
)
select campaign_id, missing_date from days
where not exists (
    select 1 from raw_ad_spend s where s.campaign_id = days.campaign_id and s.date = days.missing_date
)
