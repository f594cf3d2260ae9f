WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, place, [word, lead(word) OVER text_order, lead(word, 2) OVER text_order] AS triple
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts)
    WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1), range(3) AS steps(step)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
        len([word FOR word IN regexp_extract_all(' ' || body, '[[:space:][:punct:]](\p{L}+)', 1) IF lower(word) IN (
            'asshole', 'bastard', 'bitch', 'clown', 'cretin', 'disgusting', 'dumbass', 'idiot', 'imbecile', 'jerk',
            'loser', 'moron', 'pathetic', 'scum', 'scumbag', 'stupid', 'worthless')]) AS n_abusive
    FROM parts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'too_few_words' END,
        CASE WHEN 2 * n_repeat_words > n_words THEN 'repeated_phrases' END,
        CASE WHEN word_chars NOT BETWEEN 2 * n_words AND 12 * n_words THEN 'odd_word_length' END,
        CASE WHEN 10 * n_symbols > n_words THEN 'many_symbols' END,
        CASE WHEN 2 * n_dup_lines > n_lines THEN 'repeated_lines' END,
        CASE WHEN 5 * n_capitals > 2 * word_chars THEN 'shouting' END,
        CASE WHEN n_abusive >= 2 AND 1000 * n_abusive > n_words THEN 'abusive' END) AS reasons
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed, reasons = '' AS kept, 'v3' AS policy, reasons
FROM judged
