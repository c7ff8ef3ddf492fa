WITH ownerless AS (
    SELECT property_id FROM listings WHERE owner_id NOT IN (SELECT user_id FROM users)
), links (table_name, row_id, user_id, property_id, agent_id) AS (
    SELECT 'listings', property_id, owner_id, NULL, NULL FROM listings
    UNION ALL SELECT 'property_images', img_id, NULL, property_id, NULL FROM property_images
    UNION ALL SELECT 'favorites', favorite_id, user_id, property_id, NULL FROM favorites
    UNION ALL SELECT 'inquiries', inquiry_id, user_id, property_id, agent_id FROM inquiries
), assessed AS (
    SELECT table_name, row_id, CASE
        WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'missing_user'
        WHEN property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM listings)
            THEN 'missing_listing'
        WHEN property_id IN (SELECT property_id FROM ownerless) THEN 'removed_listing'
        WHEN agent_id IS NOT NULL AND agent_id NOT IN (SELECT user_id FROM users) THEN 'missing_agent'
    END AS reason
    FROM links
)
SELECT table_name, row_id, IF(reason = 'missing_agent', 'agent_cleared', 'removed') AS outcome, reason
FROM assessed
WHERE reason IS NOT NULL
