WITH keys (table_name, id) AS (
    SELECT 'users', user_id FROM users
    UNION ALL SELECT 'listings', property_id FROM listings
    UNION ALL SELECT 'property_images', img_id FROM property_images
    UNION ALL SELECT 'favorites', favorite_id FROM favorites
    UNION ALL SELECT 'inquiries', inquiry_id FROM inquiries
    UNION ALL SELECT 'incoming_users', seq FROM incoming_users
    UNION ALL SELECT 'incoming_listings', seq FROM incoming_listings
    UNION ALL SELECT 'incoming_images', seq FROM incoming_images
    UNION ALL SELECT 'incoming_favorites', seq FROM incoming_favorites
    UNION ALL SELECT 'incoming_inquiries', seq FROM incoming_inquiries
), counted AS (
    SELECT table_name, id, count(*) AS n FROM keys GROUP BY ALL
), names (table_name) AS (
    SELECT unnest(['users', 'listings', 'property_images', 'favorites', 'inquiries', 'incoming_users',
                   'incoming_listings', 'incoming_images', 'incoming_favorites', 'incoming_inquiries'])
)
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       count(id) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS surplus_rows,
       min(id) FILTER (n > 1) AS first_repeated_key
FROM names LEFT JOIN counted USING (table_name)
GROUP BY table_name
