-- Distinct (store, item) pairs, nulls included.
SELECT DISTINCT store, item FROM raw_sales_data
