"""Search words and their success, written in SQL over a table function that splits keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickloom.session import use_utc
from clickloom.sources.tables import read_table

SEARCH_WORDS = """
CREATE OR REPLACE TEMPORARY FUNCTION search_words(keyword STRING)
RETURNS TABLE (word STRING)
COMMENT 'The distinct lower-case words of a search keyword'
RETURN SELECT word FROM explode(array_distinct(filter(split(lower(keyword), ' '), w -> w <> ''))) AS words(word)
"""

# Repeated rows are counted first.  Both windows run from the latest action backwards, so each row costs the same
# however long its session is.
WORD_SUCCESS = """
WITH timed AS (
    SELECT session_id, unix_seconds(try_to_timestamp(action_time, 'yyyy-MM-dd HH:mm:ss')) AS second,
           nullif(search_keyword, 'null') AS keyword, coalesce(click_category_id, -1) <> -1 AS clicked
    FROM {actions}
    WHERE action_time RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$'
), counted AS (
    SELECT session_id, second, keyword, bool_or(clicked) AS clicked, count(*) AS n
    FROM timed
    WHERE second IS NOT NULL AND (keyword IS NOT NULL OR clicked)
    GROUP BY session_id, second, keyword
), followed AS (
    SELECT keyword, n,
           min(if(clicked, second, NULL)) OVER (PARTITION BY session_id ORDER BY second DESC
               RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS next_click,
           min(if(keyword IS NULL, NULL, second)) OVER (PARTITION BY session_id ORDER BY second DESC
               RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS next_search
    FROM counted
)
SELECT word, sum(n) AS searches, sum(if(next_click < coalesce(next_search, next_click + 1), n, 0)) AS successes,
       successes / searches AS success_rate
FROM followed, LATERAL search_words(keyword)
GROUP BY word
"""


def search_word_success(actions: DataFrame) -> DataFrame:
    """For each word, how many searches had it and how many of them led to a click before the session's next search."""
    spark = actions.sparkSession
    spark.sql(SEARCH_WORDS)
    return spark.sql(WORD_SUCCESS, actions=actions)


def search_word_success_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return search_word_success(read_table(spark, data_dir, "user_actions"))
