-- The stored log, every row and column.
SELECT * FROM interaction_log
