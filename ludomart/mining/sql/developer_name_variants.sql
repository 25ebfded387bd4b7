-- DuckDB's own edit distance counts bytes, so the single edits are spelled out.
WITH names AS (
    SELECT firm, count(*) AS games,
        translate(firm, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM game_credits
    WHERE role = 'developer'
    GROUP BY firm
),
close AS MATERIALIZED (
    SELECT one.firm AS name_a, other.firm AS name_b, one.folded AS a, other.folded AS b,
        one.games AS games_a, other.games AS games_b
    FROM names one
    JOIN names other ON one.firm < other.firm AND levenshtein(one.folded, other.folded) <= 4
)
SELECT name_a, name_b, (a <> b)::INT AS distance, games_a, games_b
FROM close
WHERE list_bool_or([
    a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 2:], b[i + 1:]) OR a[i + 1:] = b[i + 2:])
    FOR i IN range(length(a) + 1)
])
