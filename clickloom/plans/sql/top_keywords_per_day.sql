-- Per action date, the ten most searched keyword texts, ties by keyword.
WITH c AS (
  SELECT action_date, search_keyword AS keyword, count(*) AS searches FROM user_actions
  WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY 1, 2
), r AS (SELECT *, CAST(row_number() OVER (PARTITION BY action_date ORDER BY searches DESC, keyword) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
