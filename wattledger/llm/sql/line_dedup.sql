WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
    FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS place
        FROM documents
    )
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, place, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, trimmed) AS pages,
        trimmed <> '' AND pages >= 5 AND pages / site_pages > 0.02 AS is_boilerplate
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source, count(place) AS n_lines, count(place) FILTER (is_boilerplate) AS n_removed,
    CASE WHEN count(place) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') END AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source
