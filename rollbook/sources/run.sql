-- The moment of the run. Statements for another moment put their own in its place.
SELECT TIMESTAMP '2025-01-15 12:00:00' AS as_of
