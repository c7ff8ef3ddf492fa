WITH placed (table_name, partition_name, id, moment, texts) AS (
    SELECT 'users', 'all', user_id, created_at, concat(username, email, password_hash, phone_number)
    FROM users
    UNION ALL
    SELECT 'listings', coalesce('status=' || status, 'no_status'), property_id, listing_at,
           concat(address, city, state, zipcode, description, status, property_type)
    FROM listings
    UNION ALL
    SELECT 'property_images', 'all', img_id, NULL, concat(img_url, alt_text) FROM property_images
    UNION ALL
    SELECT 'favorites', strftime(created_at, 'month=%Y-%m'), favorite_id, created_at, ''
    FROM favorites
    UNION ALL
    SELECT 'inquiries', strftime(inquiry_at, 'month=%Y-%m'), inquiry_id, inquiry_at,
           concat(message, phone_number)
    FROM inquiries)
SELECT table_name, partition_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       min(moment) AS first_at, max(moment) AS last_at, sum(strlen(texts))::BIGINT AS text_bytes
FROM placed GROUP BY ALL
