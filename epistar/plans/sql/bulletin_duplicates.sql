-- Bulletin rows kept by cleaning that occur more than once, compared on the raw text.
SELECT col0 AS date_text, col1 AS notes, col2 AS state, col3 AS url, count(*) AS copies
FROM boletim WHERE col0 <> 'date'
GROUP BY col0, col1, col2, col3 HAVING count(*) > 1
