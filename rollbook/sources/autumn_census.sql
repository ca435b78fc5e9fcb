-- The moment of a run that is back-dated to the autumn census.
SELECT TIMESTAMP '2024-10-16 12:00:00' AS as_of
