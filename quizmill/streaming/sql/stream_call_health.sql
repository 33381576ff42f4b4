-- Calls, errors and rate limiting per model and sliding hour, without calls that were logged late.
SELECT model, make_timestamp((epoch_us(called_at) // 900000000 - back) * 900000000) AS window_start,
       count(*) AS calls, count(error) AS errors,
       count(*) FILTER (regexp_matches(error, '429|RESOURCE_EXHAUSTED')) AS rate_limited,
       max(latency_ms) AS max_latency_ms
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM (SELECT DISTINCT * FROM model_calls))
WHERE epoch_us(logged_at) - epoch_us(called_at) <= 3600000000
GROUP BY 1, 2
