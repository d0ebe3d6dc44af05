-- Tracking program aliases and how many houses use each.
SELECT program_alias AS alias, count(*) AS n
FROM houses
WHERE program_alias IS NOT NULL
GROUP BY program_alias
