WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, text, line,
        len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
        regexp_replace(lower(line), '[\x20\x09-\x0D0-9]', '', 'g') AS bare
    FROM (SELECT doc_id, source, md5(text) AS text, unnest(string_split(text, chr(10))) AS line FROM texts)
), shared AS (
    SELECT *, bare <> '' AND count(DISTINCT text) OVER (PARTITION BY source, bare) > 5 AS goes
    FROM lines
), by_lines AS (
    SELECT doc_id,
        count(*) FILTER (line_words > 0) - count(DISTINCT line) FILTER (line_words > 0) AS n_dup_lines,
        count(*) FILTER (goes) AS n_removed_lines,
        coalesce(sum(line_words) FILTER (goes), 0)::BIGINT AS n_removed_words
    FROM shared GROUP BY doc_id
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first_word,
        unnest([array_to_string(words[n:n + 7], ' ') FOR n IN range(1, len(words) - 6)]) AS passage
    FROM texts
), repeated AS (
    SELECT doc_id, first_word FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), by_windows AS (
    SELECT doc_id, count(DISTINCT first_word + step) AS covered
    FROM repeated, range(8) AS steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    n_dup_lines, coalesce(covered, 0) AS n_repeat_words, n_removed_lines, n_removed_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    n_removed_words > 0 AND n_words - n_removed_words < greatest(20, n_words / 2) AS depleted,
    NOT base_failed AND NOT depleted AS kept
FROM texts JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)
