-- Current state of every order: its row with the latest updated_at, nulls oldest.
select id, customer_id, order_date, status, created_at, updated_at
from raw_orders
where id is not null
qualify row_number() over (partition by id order by updated_at desc nulls last) = 1
