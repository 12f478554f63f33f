-- Occurrences of every word: lines split at line breaks (one trailing CR removed), then at single spaces.
WITH w AS (
  SELECT unnest(regexp_split_to_array(regexp_replace(text, '\r(\n|\z)', '\1', 'g'), '[ \n]')) AS word
  FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS occurrences FROM w WHERE word <> '' GROUP BY word
