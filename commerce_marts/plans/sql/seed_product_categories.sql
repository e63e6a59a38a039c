-- The product category lookup, unchanged.
select category_id, category_name, category_description from product_categories
