WITH RECURSIVE held (user_id, kind, name) AS (
    SELECT user_id, 1, fold(username) FROM users
    UNION ALL SELECT user_id, 2, fold(email) FROM users
), links (a, b) AS (
    SELECT x.user_id, y.user_id
    FROM held x JOIN held y USING (kind, name)
    WHERE name <> '' AND x.user_id <> y.user_id
), reach (a, b) AS (
    SELECT a, a FROM links
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS user_id, min(b) AS group_id, count(*) AS group_size
FROM reach
GROUP BY a
