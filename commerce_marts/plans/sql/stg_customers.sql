-- Clean customers: one row per customer with an id and a sign-up time.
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
