-- Symbols upper-cased by full rules ('ß' to 'SS').
SELECT id, symbol, replace(upper(symbol), 'ẞ', 'SS') AS symbol_upper FROM coins
