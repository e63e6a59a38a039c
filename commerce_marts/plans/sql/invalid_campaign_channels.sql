-- Campaign channel values outside the accepted set.
select channel, count(*) as n_rows from raw_campaigns where channel is not null and channel not in ('email', 'social', 'search', 'display', 'direct', 'referral') group by channel
