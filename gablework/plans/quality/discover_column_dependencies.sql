WITH cells (table_name, id, name, value) AS (
    SELECT 'users', *
    FROM (SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (user_id))::VARCHAR FROM users)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'listings', *
    FROM (SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (property_id))::VARCHAR
          FROM listings)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'property_images', *
    FROM (SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (img_id))::VARCHAR
          FROM property_images)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'favorites', *
    FROM (SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (favorite_id))::VARCHAR
          FROM favorites)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))
    UNION ALL SELECT 'inquiries', *
    FROM (SELECT row_number() OVER () AS id, COLUMNS(* EXCLUDE (inquiry_id))::VARCHAR
          FROM inquiries)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (id))))),
folded AS (SELECT * REPLACE (fold(value) AS value) FROM cells),
pairs AS (
    SELECT table_name, a.name AS determinant, b.name AS dependent, a.value AS given, b.value,
           count(a.value) AS n
    FROM folded a JOIN folded b USING (table_name, id) WHERE a.name <> b.name GROUP BY ALL),
groups AS (
    SELECT table_name, determinant, dependent, given, sum(n) AS size, max(n) AS agreeing
    FROM pairs GROUP BY ALL)
SELECT table_name, determinant, dependent, sum(size)::BIGINT AS compared_rows,
       count(given) AS group_count, sum(size - agreeing)::BIGINT AS violating_rows,
       (compared_rows - group_count - violating_rows) / nullif(compared_rows - group_count, 0)
           AS strength
FROM groups GROUP BY table_name, determinant, dependent
