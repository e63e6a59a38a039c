-- Payment ids found on more than one raw payment row.
select id, count(*) as n_rows from raw_payments where id is not null group by id having count(*) > 1
