-- Each document's measures, and whether it fails a base rule.
WITH words AS {{document_words}},
windows AS (
    SELECT *, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS three
    FROM words WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
twice AS (
    SELECT *, count(three) OVER (PARTITION BY doc_id, three) > 1 AS repeats FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS covered
    FROM twice
),
counted AS (
    SELECT doc_id, count(*) AS words, sum(length(word)) AS chars, count_if(covered) AS repeated
    FROM covered GROUP BY doc_id
),
lined AS (
    SELECT doc_id, text, [line FOR line IN string_split(text, chr(10))
        IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
)
SELECT
    doc_id,
    coalesce(words, 0) AS n_words,
    coalesce(chars, 0)::BIGINT AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0)::BIGINT AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN counted USING (doc_id)
