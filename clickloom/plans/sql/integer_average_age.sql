-- Truncated average of non-NULL ages.
SELECT CAST(CASE WHEN count(age) > 0 THEN trunc(sum(age) / count(age)) END AS BIGINT) AS avg_age FROM site_users
