-- The stored table as stored.
SELECT * FROM coins
