-- Rows whose price is a number above zero.
SELECT * FROM coins WHERE current_price > 0 AND NOT isnan(current_price)
