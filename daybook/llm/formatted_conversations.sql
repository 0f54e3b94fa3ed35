WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS role, coalesce(text, '') AS text
    FROM conversations
    WHERE conv_id IS NOT NULL
),
messages AS (
    SELECT conv_id, turn, role, sha256(length(role) || ':' || role || ':' || text) AS digest,
           '<|im_start|>' || regexp_replace(replace(role, chr(10), ' '), '<(\|im_(start|end)\|>)', '< \1', 'g')
               || chr(10) AS header,
           regexp_replace(text, '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body
    FROM turns
),
placed AS (
    SELECT *, sum(length(header) + length(body) + 1)
                  OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, digest) - 1 AS stop
    FROM messages
),
wholes AS (
    SELECT conv_id, count(*)::INTEGER AS n_turns, string_agg(digest, '' ORDER BY stop) AS history,
           string_agg(header || body || chr(10), '' ORDER BY stop) AS text,
           string_agg((stop - length(body)) || ':' || stop, ',' ORDER BY stop) FILTER (role = 'assistant') AS spans
    FROM placed
    GROUP BY conv_id
)
SELECT conv_id, 0::BIGINT AS part, n_turns, text, coalesce(spans, '') AS trained_spans
FROM wholes own
WHERE NOT EXISTS (
    SELECT 1 FROM wholes other
    WHERE starts_with(other.history, own.history) AND (other.n_turns > own.n_turns OR other.conv_id < own.conv_id)
)
