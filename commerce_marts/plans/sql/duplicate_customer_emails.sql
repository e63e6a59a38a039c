-- Email values found on more than one customer row.
select email, count(*) as n_rows from raw_customers where email is not null group by email having count(*) > 1
