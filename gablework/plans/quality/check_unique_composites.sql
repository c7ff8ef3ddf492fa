WITH counted (key_name, first_id, property_id, row_count) AS (
    SELECT 'favorite_pair', min(favorite_id), property_id, count(*)
    FROM favorites GROUP BY user_id, property_id
    UNION ALL
    SELECT 'image_slot', min(img_id), property_id, count(*)
    FROM property_images GROUP BY property_id, img_order
    UNION ALL
    SELECT 'image_url', min(img_id), property_id, count(*)
    FROM property_images GROUP BY property_id, fold(img_url)
)
SELECT * FROM counted WHERE row_count > 1
