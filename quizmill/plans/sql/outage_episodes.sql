-- Each model's runs of minutes in which at least half of its calls were refused.
WITH calls AS (
    SELECT DISTINCT call_id, model, question_id, epoch_us(called_at) // 60000000 AS minute_no,
           regexp_matches(error, '503|UNAVAILABLE|high demand') AS refused
    FROM model_calls
), down AS (
    SELECT model, minute_no,
           minute_no - lag(minute_no) OVER (PARTITION BY model ORDER BY minute_no) AS gap
    FROM calls GROUP BY model, minute_no HAVING 2 * count(*) FILTER (refused) >= count(*)
), episodes AS (
    SELECT *, count(*) FILTER (gap > 10) OVER (PARTITION BY model ORDER BY minute_no) AS episode
    FROM down
)
SELECT model, make_timestamp(min(minute_no) * 60000000) AS started_at,
       make_timestamp((max(minute_no) + 1) * 60000000) AS ended_at,
       count(DISTINCT minute_no) AS down_minutes, count(*) AS refused_calls,
       count(DISTINCT question_id) AS questions
FROM episodes JOIN calls USING (model, minute_no)
WHERE refused
GROUP BY model, episode
