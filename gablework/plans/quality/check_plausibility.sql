WITH acts (table_name, row_id, user_id, property_id, acted_at) AS (
    SELECT 'listings', property_id, owner_id, NULL, listing_at FROM listings
    UNION ALL SELECT 'favorites', favorite_id, user_id, property_id, created_at FROM favorites
    UNION ALL SELECT 'inquiries', inquiry_id, user_id, property_id, inquiry_at FROM inquiries
), offsets (table_name, row_id, finding, seconds_off) AS (
    SELECT table_name, row_id, 'before_user', date_diff('second', acted_at, created_at)
    FROM acts JOIN users USING (user_id)
    UNION ALL
    SELECT table_name, row_id, 'before_listing', date_diff('second', acted_at, listing_at)
    FROM acts JOIN listings USING (property_id)
    UNION ALL
    SELECT table_name, row_id, 'after_now',
           date_diff('second', TIMESTAMP '2024-02-15 12:00:00', acted_at)
    FROM acts
), usual AS (
    SELECT city_key, first(state_key ORDER BY n DESC, state_key) AS state_key
    FROM (SELECT fold(city) AS city_key, fold(state) AS state_key, count(*) AS n
          FROM listings GROUP BY ALL)
    GROUP BY city_key
)
SELECT * FROM offsets WHERE seconds_off > 0
UNION ALL
SELECT 'listings', property_id, 'state_mismatch', NULL
FROM listings JOIN usual ON city_key = fold(city)
WHERE fold(state) <> state_key
