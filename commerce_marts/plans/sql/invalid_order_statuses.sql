-- Order status values outside the accepted set.
select status, count(*) as n_rows from raw_orders where status is not null and status not in ('pending', 'processing', 'shipped', 'delivered', 'returned', 'cancelled') group by status
