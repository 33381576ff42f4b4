-- For each failed call, whether it is retried and after how long.
SELECT call_id, question_id, retryable,
       CASE WHEN NOT retryable THEN NULL
            WHEN hint != '' THEN hint::DOUBLE + 2
            WHEN regexp_matches(error, '503|UNAVAILABLE') THEN 120 * attempt
            ELSE 60 END AS wait_seconds,
       retryable AND attempt < 3 AS will_retry
FROM (SELECT DISTINCT *, regexp_extract(error, 'retry in ([0-9]+\.?[0-9]*)s', 1) AS hint,
             regexp_matches(error, '429|RESOURCE_EXHAUSTED|503|UNAVAILABLE|high demand') AS retryable
      FROM model_calls WHERE error IS NOT NULL)
