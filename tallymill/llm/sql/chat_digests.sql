-- The length of a formatted turn holds for roles that URL encoding leaves as they are.
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, role, text) AS place,
        count(*) OVER (PARTITION BY conv_id) AS n_turns,
        24 + length(role) + length(text) + len(regexp_extract_all(text, '<\\*\|')) AS shown
    FROM turns
), prefixes AS (
    SELECT *, sum(shown) OVER (PARTITION BY conv_id ORDER BY place) AS prefix FROM numbered
), joined AS (
    SELECT conv_id, n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY place) AS plain,
        string_agg(IF(role = 'assistant', text, ''), '' ORDER BY place) AS loss,
        sum(prefix) FILTER (role = 'assistant' OR place = n_turns) AS formatted_chars,
        count(*) FILTER (role = 'assistant') AS n_examples
    FROM prefixes GROUP BY conv_id, n_turns
)
SELECT conv_id, n_turns, sha256(plain) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256,
    formatted_chars::BIGINT AS formatted_chars, n_examples
FROM joined
