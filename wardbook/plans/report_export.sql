-- The clinical notes of 2019 per month. Every format must show the same figures.
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM (
    SELECT date_trunc('month', obs_datetime)::DATE AS month, count(*) AS row_count,
           count(*) - count(value_text) AS null_notes, count(*) FILTER (value_text = '') AS empty_notes,
           coalesce(sum(length(value_text)), 0)::BIGINT AS note_chars,
           min(obs_datetime) AS first_at, max(obs_datetime) AS last_at
    FROM live_obs WHERE asked IN ('consultation note', 'discharge summary') AND year(obs_datetime) = 2019
    GROUP BY ALL
)
