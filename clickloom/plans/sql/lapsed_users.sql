-- Users who were active on one day and absent on the next day of the log.
WITH active AS (
  SELECT DISTINCT TRY_CAST(action_date AS DATE) AS day, user_id FROM user_actions
  WHERE TRY_CAST(action_date AS DATE) IS NOT NULL AND user_id IS NOT NULL
)
SELECT CAST(a.day + 1 AS DATE) AS absent_date, a.user_id FROM active a
WHERE a.day + 1 IN (SELECT day FROM active)
  AND NOT EXISTS (SELECT 1 FROM active b WHERE b.user_id = a.user_id AND b.day = a.day + 1)
