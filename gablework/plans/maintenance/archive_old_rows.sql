WITH f AS (SELECT *, created_at < '2023-08-15 12:00:00' AS is_due FROM favorites),
q AS (SELECT *, inquiry_at < '2023-08-15 12:00:00' AS is_due FROM inquiries),
listing_holds AS (
    SELECT property_id, count(*) AS n
    FROM (SELECT property_id FROM f WHERE NOT is_due
          UNION ALL SELECT property_id FROM q WHERE NOT is_due)
    GROUP BY ALL),
p AS (
    SELECT *, coalesce(listing_at < '2023-08-15 12:00:00' AND status = 'sold', false) AS is_due
    FROM listings LEFT JOIN listing_holds USING (property_id)),
user_holds AS (
    SELECT user_id, count(*) AS n
    FROM (SELECT owner_id AS user_id FROM p WHERE NOT is_due OR n > 0
          UNION ALL SELECT user_id FROM f WHERE NOT is_due
          UNION ALL SELECT user_id FROM q WHERE NOT is_due
          UNION ALL SELECT agent_id FROM q WHERE NOT is_due AND agent_id <> user_id)
    GROUP BY ALL),
due (table_name, row_id, n) AS (
    SELECT 'users', user_id, n FROM users LEFT JOIN user_holds USING (user_id)
    WHERE created_at < '2023-08-15 12:00:00'
    UNION ALL SELECT 'listings', property_id, n FROM p WHERE is_due
    UNION ALL SELECT 'property_images', img_id, NULL FROM property_images
    WHERE property_id IN (SELECT property_id FROM p WHERE is_due AND n IS NULL)
    UNION ALL SELECT 'favorites', favorite_id, NULL FROM f WHERE is_due
    UNION ALL SELECT 'inquiries', inquiry_id, NULL FROM q WHERE is_due)
SELECT table_name, row_id, IF(n IS NULL, 'archived', 'held') AS outcome, coalesce(n, 0) AS held_by
FROM due
