-- Per day, keyword -> number of searches.
WITH c AS (
  SELECT action_date, search_keyword AS k, count(*) AS n FROM user_actions
  WHERE search_keyword IS NOT NULL AND search_keyword <> 'null' GROUP BY 1, 2
)
SELECT action_date, map_from_entries(list(struct_pack(k := k, v := n))) AS keyword_counts FROM c GROUP BY 1
