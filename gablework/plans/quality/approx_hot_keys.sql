WITH named (table_name, column_name, id_value) AS (
    SELECT 'listings', 'owner_id', owner_id FROM listings
    UNION ALL SELECT 'property_images', 'property_id', property_id FROM property_images
    UNION ALL SELECT 'favorites', 'user_id', user_id FROM favorites
    UNION ALL SELECT 'favorites', 'property_id', property_id FROM favorites
    UNION ALL SELECT 'inquiries', 'user_id', user_id FROM inquiries
    UNION ALL SELECT 'inquiries', 'property_id', property_id FROM inquiries
    UNION ALL SELECT 'inquiries', 'agent_id', agent_id FROM inquiries
)
SELECT table_name, column_name, id_value,
       sum(count(*)) OVER (PARTITION BY table_name, column_name)::BIGINT AS filled_rows,
       count(*) AS count_estimate
FROM named
WHERE id_value IS NOT NULL
GROUP BY table_name, column_name, id_value
QUALIFY 100 * count_estimate >= filled_rows
