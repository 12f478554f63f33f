-- Paying users scored 1 to 5 by the share of users with a smaller value.
WITH paid AS (
    SELECT user_id, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS t,
           len(list_filter(string_split(pay_product_ids, ','), lambda x: try_cast(trim(x) AS BIGINT) IS NOT NULL)) AS n
    FROM user_actions
    WHERE pay_product_ids <> 'null'
      AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), users AS (
    SELECT user_id, max(t) AS last_paid, count(*) AS payments, sum(n)::BIGINT AS products
    FROM paid WHERE t IS NOT NULL AND n > 0 GROUP BY user_id
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_paid) - 1) // (SELECT count(*) FROM users) AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY payments) - 1) // (SELECT count(*) FROM users) AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY products) - 1) // (SELECT count(*) FROM users) AS volume_score
FROM users
