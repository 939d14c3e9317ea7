-- Rows whose price is NULL or NaN.
SELECT * FROM coins WHERE current_price IS NULL OR isnan(current_price)
