-- Truncated mean page id per user over actions with a page id.
SELECT user_id, CAST(CASE WHEN count(page_id) > 0 THEN trunc(sum(page_id) / count(page_id)) END AS BIGINT) AS mean_page_id
FROM user_actions GROUP BY user_id
