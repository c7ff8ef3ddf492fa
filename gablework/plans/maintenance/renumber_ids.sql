WITH links (table_name, old_id, user_id, property_id, agent_id) AS (
    SELECT 'users', user_id, NULL, NULL, NULL FROM users
    UNION ALL SELECT 'listings', property_id, owner_id, NULL, NULL FROM listings
    UNION ALL SELECT 'property_images', img_id, NULL, property_id, NULL FROM property_images
    UNION ALL SELECT 'favorites', favorite_id, user_id, property_id, NULL FROM favorites
    UNION ALL SELECT 'inquiries', inquiry_id, user_id, property_id, agent_id FROM inquiries
), new_users AS (
    SELECT user_id AS id, row_number() OVER (ORDER BY user_id) AS place FROM users
), new_listings AS (
    SELECT property_id AS id, row_number() OVER (ORDER BY property_id) AS place FROM listings
)
SELECT table_name, old_id, row_number() OVER (PARTITION BY table_name ORDER BY old_id) AS new_id,
       u.place AS new_user_id, l.place AS new_property_id, a.place AS new_agent_id
FROM links
LEFT JOIN new_users u ON u.id = user_id
LEFT JOIN new_listings l ON l.id = property_id
LEFT JOIN new_users a ON a.id = agent_id
