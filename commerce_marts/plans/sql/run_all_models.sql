-- Row count of every model the full build publishes (views) or writes (tables).
select 'stg_customers' as model_name, 'view' as materialization, (
    select count(*) from (
        select
            id as customer_id,
            first_name,
            last_name,
            first_name || ' ' || last_name as full_name,
            lower(trim(email)) as email,
            created_at as customer_created_at,
            updated_at as customer_updated_at,
            (first_name is null or last_name is null) as is_missing_name_flag,
            coalesce(email is null or email = '' or strpos(email, '@') = 0, true) as is_invalid_email_flag,
            case
                when email like '%gmail.com' then 'Gmail'
                when email like '%yahoo.com' then 'Yahoo'
                when email like '%outlook.com' or email like '%hotmail.com' then 'Microsoft'
                else 'Other'
            end as email_provider
        from raw_customers
        where id is not null and created_at is not null
    )
) as row_count
union all
select 'stg_orders' as model_name, 'view' as materialization, (
    select count(*) from (
        with current_versions as (
            select *
            from raw_orders
            where id is not null
            qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
        )
        select
            id as order_id,
            customer_id,
            order_date,
            status as order_status,
            created_at as order_created_at,
            updated_at as order_updated_at,
            coalesce(status = 'delivered', false) as is_completed_order,
            coalesce(status in ('cancelled', 'returned'), false) as is_cancelled_order,
            coalesce(status in ('pending', 'processing'), false) as is_pending_order,
            year(order_date) as order_year,
            month(order_date) as order_month,
            quarter(order_date) as order_quarter,
            day(order_date) as order_day,
            dayofweek(order_date) + 1 as order_day_of_week,
            cast(date_trunc('month', order_date) as date) as order_month_date,
            cast(date_trunc('quarter', order_date) as date) as order_quarter_date,
            cast(date_trunc('week', order_date) as date) as order_week_date,
            case when dayofweek(order_date) in (0, 6) then 'Weekend' else 'Weekday' end as order_day_type,
            case
                when hour(created_at) between 6 and 11 then 'Morning'
                when hour(created_at) between 12 and 17 then 'Afternoon'
                when hour(created_at) between 18 and 22 then 'Evening'
                else 'Night'
            end as order_time_of_day
        from current_versions
        where customer_id is not null
          and order_date is not null
          and order_date between date '2020-01-01' and date '2025-01-31'
    )
) as row_count
union all
select 'stg_payments' as model_name, 'view' as materialization, (
    select count(*) from (
        with distinct_payments as (
            select distinct * from raw_payments
            where id is not null and order_id is not null and created_at is not null
              and (amount is null or amount > 0)
        )
        select
            id as payment_id,
            order_id,
            payment_method,
            amount as amount_cents,
            cast(amount / 100 as decimal(18, 2)) as amount_usd,
            created_at as payment_created_at,
            case
                when payment_method in ('credit_card', 'debit_card') then 'Card Payment'
                when payment_method = 'gift_card' then 'Gift Card'
                when payment_method = 'bank_transfer' then 'Bank Transfer'
                when payment_method = 'coupon' then 'Coupon/Discount'
                when payment_method = 'cash' then 'Cash'
                else 'Other'
            end as payment_method_category,
            coalesce(amount <= 0, false) as is_invalid_amount_flag,
            (payment_method is null or payment_method = '') as is_missing_method_flag,
            case
                when amount < 2500 then 'Small'
                when amount < 10000 then 'Medium'
                when amount < 50000 then 'Large'
                else 'Extra Large'
            end as payment_amount_tier,
            year(created_at) as payment_year,
            month(created_at) as payment_month,
            quarter(created_at) as payment_quarter,
            day(created_at) as payment_day,
            hour(created_at) as payment_hour
        from distinct_payments
    )
) as row_count
union all
select 'stg_campaigns' as model_name, 'view' as materialization, (
    select count(*) from (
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
    )
) as row_count
union all
select 'stg_ad_spend' as model_name, 'view' as materialization, (
    select count(*) from (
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
    )
) as row_count
union all
select 'customer_order_history' as model_name, 'view' as materialization, (
    select count(*) from (
        with current_orders as (
            select * from raw_orders
            where id is not null
            qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
        ),
        orders as (
            select o.id as order_id, o.customer_id, o.order_date, c.created_at as customer_created_at
            from current_orders o
            join raw_customers c on c.id = o.customer_id and c.created_at is not null
            where o.order_date between date '2020-01-01' and date '2025-01-31'
        ),
        payments as (
            select distinct * from raw_payments
            where id is not null and order_id is not null and created_at is not null
              and (amount is null or amount > 0)
        ),
        amounts as (
            select order_id, sum(cast(amount as decimal(18, 0)) * 0.01) as total
            from payments group by order_id
        ),
        with_amount as (
            select o.*, coalesce(a.total, 0) as amount
            from orders o left join amounts a using (order_id)
        )
        select
            order_id,
            customer_id,
            order_date,
            row_number() over w as customer_order_sequence,
            date_diff('day', lag(order_date) over w, order_date) as days_since_previous_order,
            date_diff('day', cast(customer_created_at as date), order_date) as days_as_customer_at_order,
            case row_number() over w when 1 then 'First Order' when 2 then 'Second Order' else 'Repeat Order' end as order_type_category,
            cast(sum(amount) over (w rows between unbounded preceding and current row) as decimal(38, 2)) as customer_running_total,
            avg(cast(amount as double)) over (w rows between 2 preceding and current row) as customer_3_order_avg_amount
        from with_amount
        window w as (partition by customer_id order by order_date, order_id)
    )
) as row_count
union all
select 'order_payment_profile' as model_name, 'view' as materialization, (
    select count(*) from (
        with current_versions as (
            select * from raw_orders
            where id is not null
            qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
        ),
        orders as (
            select id as order_id, status
            from current_versions
            where customer_id is not null and order_date between date '2020-01-01' and date '2025-01-31'
        ),
        payments as (
            select distinct *,
                case
                    when payment_method in ('credit_card', 'debit_card') then 'Card Payment'
                    when payment_method = 'gift_card' then 'Gift Card'
                    when payment_method = 'bank_transfer' then 'Bank Transfer'
                    when payment_method = 'coupon' then 'Coupon/Discount'
                    when payment_method = 'cash' then 'Cash'
                    else 'Other'
                end as category,
                cast(amount as decimal(18, 0)) * 0.01 as dollars
            from raw_payments
            where id is not null and order_id is not null and created_at is not null and (amount is null or amount > 0)
        ),
        stats as (
            select
                p.order_id,
                max(o.status) as status,
                count(*) as payment_count,
                cast(sum(p.dollars) as decimal(38, 2)) as total_payment_amount,
                cast(sum(p.dollars) as double) / count(p.dollars) as avg_payment_amount,
                cast(min(p.dollars) as decimal(18, 2)) as min_payment_amount,
                cast(max(p.dollars) as decimal(18, 2)) as max_payment_amount,
                count(distinct p.category) as distinct_payment_categories,
                date_diff('minute', min(p.created_at), max(p.created_at)) as payment_window_minutes,
                bool_or(p.payment_method in ('credit_card', 'debit_card')) as used_card,
                bool_or(p.payment_method = 'gift_card') as used_gift_card,
                bool_or(p.payment_method = 'coupon') as used_coupon
            from payments p join orders o using (order_id)
            group by p.order_id
        )
        select
            order_id,
            payment_count,
            total_payment_amount,
            avg_payment_amount,
            min_payment_amount,
            max_payment_amount,
            distinct_payment_categories,
            payment_window_minutes,
            payment_count > 1 as is_split_payment_order,
            coalesce(status = 'delivered', false) as is_fully_paid_order,
            cast(case when coalesce(used_card, false) then round(total_payment_amount * 0.8, 2) else 0 end as decimal(38, 2)) as card_payment_amount,
            cast(case when coalesce(used_gift_card, false) then round(total_payment_amount * 0.1, 2) else 0 end as decimal(38, 2)) as gift_card_payment_amount,
            cast(case when coalesce(used_coupon, false) then round(total_payment_amount * 0.1, 2) else 0 end as decimal(38, 2)) as coupon_payment_amount,
            cast(0 as decimal(38, 2)) as bank_transfer_payment_amount
        from stats
    )
) as row_count
union all
select 'dim_customers' as model_name, 'table' as materialization, (
    select count(*) from (
        with current_orders as (
            select * from raw_orders
            where id is not null
            qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
        ),
        orders as (
            select o.id as order_id, o.customer_id, o.order_date, o.status
            from current_orders o
            join raw_customers c on c.id = o.customer_id and c.created_at is not null
            where o.order_date between date '2020-01-01' and date '2025-01-31'
        ),
        payments as (
            select distinct * from raw_payments
            where id is not null and order_id is not null and created_at is not null
              and (amount is null or amount > 0)
        ),
        amounts as (
            select order_id, sum(cast(amount as decimal(18, 0)) * 0.01) as total
            from payments group by order_id
        ),
        per_customer as (
            select
                o.customer_id,
                count(*) as total_orders,
                count(*) filter (where o.status = 'delivered') as completed_orders,
                cast(sum(coalesce(a.total, 0)) as decimal(38, 2)) as lifetime_value,
                max(o.order_date) as last_order_date
            from orders o left join amounts a using (order_id)
            group by o.customer_id
        )
        select
            customer_id,
            total_orders,
            completed_orders,
            lifetime_value,
            last_order_date,
            date_diff('day', last_order_date, date '2025-01-31') as days_since_last_order,
            case
                when total_orders = 1 and date_diff('day', last_order_date, date '2025-01-31') <= 30 then 'New Customer'
                when date_diff('day', last_order_date, date '2025-01-31') <= 30 then 'Active Customer'
                when date_diff('day', last_order_date, date '2025-01-31') <= 90 then 'At Risk'
                when date_diff('day', last_order_date, date '2025-01-31') <= 365 then 'Dormant'
                else 'Lost Customer'
            end as customer_lifecycle_stage,
            case
                when lifetime_value >= 1000 then 'High Value'
                when lifetime_value >= 500 then 'Medium Value'
                when lifetime_value >= 100 then 'Low Value'
                else 'Minimal Value'
            end as customer_value_tier,
            case
                when total_orders >= 10 then 'Frequent Buyer'
                when total_orders >= 5 then 'Regular Buyer'
                when total_orders >= 2 then 'Repeat Buyer'
                else 'One-time Buyer'
            end as order_frequency_tier
        from per_customer
    )
) as row_count
union all
select 'fct_orders' as model_name, 'table' as materialization, (
    select count(*) from (
        with current_orders as (
            select * from raw_orders
            where id is not null
            qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
        ),
        orders as (
            select o.id as order_id, o.customer_id, o.order_date, c.created_at as customer_created_at
            from current_orders o
            join raw_customers c on c.id = o.customer_id and c.created_at is not null
            where o.order_date between date '2020-01-01' and date '2025-01-31'
        ),
        payments as (
            select distinct * from raw_payments
            where id is not null and order_id is not null and created_at is not null
              and (amount is null or amount > 0)
        ),
        amounts as (
            select order_id, sum(cast(amount as decimal(18, 0)) * 0.01) as total
            from payments group by order_id
        ),
        with_amount as (
            select o.*, coalesce(a.total, 0) as amount
            from orders o left join amounts a using (order_id)
        )
        select
            order_id,
            customer_id,
            order_date,
            row_number() over w as customer_order_sequence,
            date_diff('day', lag(order_date) over w, order_date) as days_since_previous_order,
            date_diff('day', cast(customer_created_at as date), order_date) as days_as_customer_at_order,
            case row_number() over w when 1 then 'First Order' when 2 then 'Second Order' else 'Repeat Order' end as order_type_category,
            cast(sum(amount) over (w rows between unbounded preceding and current row) as decimal(38, 2)) as customer_running_total,
            avg(cast(amount as double)) over (w rows between 2 preceding and current row) as customer_3_order_avg_amount
        from with_amount
        window w as (partition by customer_id order by order_date, order_id)
    )
) as row_count
union all
select 'dim_campaigns' as model_name, 'table' as materialization, (
    select count(*) from (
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
    )
) as row_count
union all
select 'fct_campaign_performance' as model_name, 'table' as materialization, (
    select count(*) from (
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
    )
) as row_count
