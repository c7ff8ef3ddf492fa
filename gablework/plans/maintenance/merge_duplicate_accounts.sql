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
), members AS (
    SELECT a AS id, min(b) AS kept_id FROM reach GROUP BY a
)
SELECT u.user_id, username,
       (SELECT count(*) - 1 FROM members WHERE kept_id = u.user_id) AS dropped_accounts,
       (SELECT count(*) FROM listings JOIN members ON id = owner_id
        WHERE kept_id = u.user_id) AS listing_count,
       (SELECT count(DISTINCT property_id) FROM favorites f JOIN members ON id = f.user_id
        WHERE kept_id = u.user_id) AS favorite_count,
       (SELECT count(*) FROM inquiries i JOIN members ON id = i.user_id
        WHERE kept_id = u.user_id) AS inquiry_count,
       (SELECT count(*) FROM inquiries JOIN members ON id = agent_id
        WHERE kept_id = u.user_id) AS handled_count
FROM users u
WHERE u.user_id IN (SELECT kept_id FROM members)
