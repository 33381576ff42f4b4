-- Per conversation, digests of all its turns and of the assistant's texts, which carry the loss.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
           string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(loss) AS loss_chars,
       sha256(loss) AS loss_sha256
FROM joined
