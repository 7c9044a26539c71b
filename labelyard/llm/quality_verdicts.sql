-- The measures of every document, and whether it passes all quality rules.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM places
), repeated AS (
    SELECT doc_id, place FROM windows WHERE len(five) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(5) s(shift) GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           length(regexp_replace(body, '[^\p{L}\p{M}]', '', 'g')) AS n_letters
    FROM texts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed OR 10 * n_symbols > n_words
            OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
            OR (n_dup_lines > 2 AND 2 * n_dup_lines > n_lines)
            OR 2 * n_capitals > word_chars OR 3 * n_letters < word_chars) AS kept
FROM measures
