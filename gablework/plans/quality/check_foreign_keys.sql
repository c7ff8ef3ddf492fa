WITH orphans (table_name, column_name, missing_id, row_id) AS (
    SELECT 'listings', 'owner_id', owner_id, property_id
    FROM listings WHERE owner_id NOT IN (SELECT user_id FROM users)
    UNION ALL
    SELECT 'property_images', 'property_id', property_id, img_id
    FROM property_images WHERE property_id NOT IN (SELECT property_id FROM listings)
    UNION ALL
    SELECT 'inquiries', 'user_id', user_id, inquiry_id
    FROM inquiries WHERE user_id NOT IN (SELECT user_id FROM users)
    UNION ALL
    SELECT 'inquiries', 'property_id', property_id, inquiry_id
    FROM inquiries WHERE property_id NOT IN (SELECT property_id FROM listings)
    UNION ALL
    SELECT 'inquiries', 'agent_id', agent_id, inquiry_id
    FROM inquiries WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT user_id FROM users)
)
SELECT table_name, column_name, missing_id, count(*) AS row_count, min(row_id) AS first_row_id
FROM orphans
GROUP BY ALL
