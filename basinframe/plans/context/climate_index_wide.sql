-- Twelve months from each line that starts with a year.
-- uses: index_tokens
SELECT archivo, linea_no, make_date(numbers[1]::INT, m, 1) AS fecha, numbers[m + 1] AS oni
FROM (SELECT *, unnest(range(1, 13)) AS m FROM index_tokens)
WHERE formato = 'wide' AND regexp_full_match(tokens[1], '[1-9]\d{3}')
