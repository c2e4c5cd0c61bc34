-- Month-end index values within the study period.
-- uses: index_tokens
SELECT archivo, linea_no, last_day(make_date(numbers[1]::INT, numbers[2]::INT, 1)) AS fecha,
       numbers[3] AS oni
FROM index_tokens
WHERE formato = 'long' AND regexp_full_match(tokens[1] || tokens[2], '\d+')
  AND numbers[2] BETWEEN 1 AND 12 AND numbers[3] IS NOT NULL
  AND numbers[1] * 100 + numbers[2] BETWEEN 201501 AND 202603
