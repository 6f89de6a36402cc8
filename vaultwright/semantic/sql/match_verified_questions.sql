WITH worded AS (
    SELECT question_id, prompt, regexp_extract_all(lower(prompt), '[^ \t\n\r?!.,]+') AS words
    FROM question_log
)
SELECT question_id, prompt,
       CASE WHEN prompt = 'yearly revenue per nation' THEN 'exact'
            WHEN words[2] <> 'revenue' THEN 'synonym' ELSE 'normalised' END AS match_kind
FROM worded
WHERE regexp_full_match(array_to_string(words, ' '), 'yearly (revenue|sales|income) per nation')
