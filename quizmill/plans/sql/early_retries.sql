-- Retries that came sooner than the waiting policy allows.
WITH calls AS (
    SELECT DISTINCT call_id, run_id, question_id, attempt, epoch_us(called_at) AS micros, latency_ms,
           CASE WHEN regexp_matches(error, '429|RESOURCE_EXHAUSTED|503|UNAVAILABLE|high demand')
           THEN coalesce(
               try_cast(regexp_extract(error, 'retry in ([0-9]+\.?[0-9]*)s', 1) AS DOUBLE) + 2,
               if(regexp_matches(error, '503|UNAVAILABLE'), 120 * attempt, 60)) END AS wait
    FROM model_calls
)
SELECT call_id, lag(call_id) OVER turns AS previous_call_id, run_id, question_id,
       (micros - lag(micros) OVER turns) // 1000 - coalesce(lag(latency_ms) OVER turns, 0)
           AS waited_ms,
       round(lag(wait) OVER turns * 1000)::BIGINT AS required_ms
FROM calls
WINDOW turns AS (PARTITION BY run_id, question_id ORDER BY micros, call_id)
QUALIFY attempt = lag(attempt) OVER turns + 1 AND waited_ms < required_ms
