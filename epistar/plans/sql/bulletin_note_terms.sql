-- Twenty most frequent letter-run terms of the notes, NFC and lower-case folded.
WITH notes AS (
  SELECT row_number() OVER () AS rid, lower(nfc_normalize(col1)) AS n
  FROM boletim WHERE col0 <> 'date' AND col1 IS NOT NULL AND col1 <> ''
), t AS (
  SELECT rid, unnest(regexp_extract_all(n, '\p{L}+')) AS term FROM notes
), c AS (
  SELECT term, count(*) AS occurrences, count(DISTINCT rid) AS bulletins FROM t GROUP BY term
)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) AS INTEGER) AS rank,
       term, occurrences, bulletins
FROM c ORDER BY occurrences DESC, term LIMIT 20
