WITH cleared (table_name, clear_order, rows_before, column_count) AS (
    SELECT 'inquiries', 1, count(*), 7 FROM inquiries
    UNION ALL SELECT 'favorites', 2, count(*), 4 FROM favorites
    UNION ALL SELECT 'property_images', 3, count(*), 5 FROM property_images
    UNION ALL SELECT 'listings', 4, count(*), 14 FROM listings
    UNION ALL SELECT 'users', 5, count(*), 6 FROM users
)
SELECT table_name, clear_order, rows_before, 0::BIGINT AS rows_after, column_count,
       1::BIGINT AS next_id
FROM cleared
