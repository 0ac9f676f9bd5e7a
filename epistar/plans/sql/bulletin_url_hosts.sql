-- Bulletins, distinct URLs and normalised states per URL host.
SELECT host, count(*) AS bulletins, count(DISTINCT url) AS distinct_urls, count(DISTINCT st) AS states
FROM (SELECT CASE WHEN strpos(col3, '://') > 0
                  THEN lower(regexp_extract(col3, '^.*?://([^/?#:]*)', 1)) END AS host,
             col3 AS url, upper(regexp_replace(col2, '^\s+|\s+$', '', 'g')) AS st
      FROM boletim WHERE col0 <> 'date')
GROUP BY host
