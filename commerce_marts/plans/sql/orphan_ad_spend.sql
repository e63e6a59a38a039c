-- Ad spend rows whose campaign id matches no campaign.
select campaign_id, date, spend from raw_ad_spend s where campaign_id is not null and not exists (select 1 from raw_campaigns c where c.campaign_id = s.campaign_id)
