-- Lab results per basin and year.
-- uses: typed_samples
SELECT cuenca, year(sampled)::INT AS a_o, count(*) AS row_count, count(resultado) AS result_count,
       min(sampled) AS first_time, max(sampled) AS last_time
FROM typed_samples
WHERE cuenca IS NOT NULL AND sampled IS NOT NULL
GROUP BY ALL
