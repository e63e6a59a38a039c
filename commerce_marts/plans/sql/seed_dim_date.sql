-- The calendar lookup, unchanged.
select date_id, calendar_date, year, quarter, month, day, day_of_week, month_name, is_weekend, is_holiday
from dim_date
