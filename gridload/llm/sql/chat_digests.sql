WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), ''
                      ORDER BY turn NULLS LAST, role, text) AS transcript,
           string_agg(if(role = 'assistant', text, ''), ''
                      ORDER BY turn NULLS LAST, role, text) AS loss
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(transcript) AS turns_sha256,
       length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
       length(transcript) + n_turns * (length('<turn><text></turn>') - 2)
           + len(regexp_extract_all(transcript, '\\|<turn>|<text>|</turn>|<\|endoftext\|>'))
           AS formatted_chars
FROM joined
