WITH assessed (table_name, row_id, broken) AS (
    SELECT 'users', user_id, [
        IF(trim(username || email, ' ') = '', 'check', NULL),
        IF(length(username) > 50 OR length(email) > 100 OR length(password_hash) > 255
           OR length(phone_number) > 20, 'length', NULL),
        IF(user_id IS NULL OR count(*) OVER (PARTITION BY user_id) > 1, 'primary_key', NULL),
        IF(user_id IS NULL OR username IS NULL OR email IS NULL OR password_hash IS NULL
           OR created_at IS NULL, 'required', NULL),
        IF(user_id > min(user_id) OVER (PARTITION BY fold(username))
           OR user_id > min(user_id) OVER (PARTITION BY fold(email)), 'unique', NULL)
    ] FROM users
    UNION ALL
    SELECT 'listings', property_id, [
        IF(fold(status) NOT IN ('ACTIVE', 'SOLD', 'PENDING')
           OR fold(property_type) NOT IN ('CONDO', 'HOUSE', 'APARTMENT', 'TOWNHOUSE', 'LAND'), 'enum', NULL),
        IF(length(address) > 255 OR length(city) > 100 OR length(state) > 100
           OR length(zipcode) > 20 OR strlen(description) > 65535, 'length', NULL),
        IF(property_id IS NULL OR count(*) OVER (PARTITION BY property_id) > 1, 'primary_key', NULL),
        IF(price NOT BETWEEN -999999999999 AND 999999999999
           OR bedrooms NOT BETWEEN 0 AND 255 OR bathrooms NOT BETWEEN 0 AND 255
           OR sqft NOT BETWEEN 0 AND 4294967295, 'range', NULL),
        IF(owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM users), 'reference', NULL),
        IF(property_id IS NULL OR owner_id IS NULL OR address IS NULL OR city IS NULL
           OR state IS NULL OR price IS NULL OR bedrooms IS NULL OR bathrooms IS NULL
           OR sqft IS NULL OR listing_at IS NULL OR status IS NULL OR property_type IS NULL, 'required', NULL)
    ] FROM listings
    UNION ALL
    SELECT 'property_images', img_id, [
        IF(img_order <= 0, 'check', NULL),
        IF(length(img_url) > 255 OR length(alt_text) > 255, 'length', NULL),
        IF(img_id IS NULL OR count(*) OVER (PARTITION BY img_id) > 1, 'primary_key', NULL),
        IF(img_order NOT BETWEEN 0 AND 4294967295, 'range', NULL),
        IF(property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM listings), 'reference', NULL),
        IF(img_id IS NULL OR property_id IS NULL OR img_url IS NULL OR img_order IS NULL, 'required', NULL),
        IF(img_id > min(img_id) OVER (PARTITION BY property_id, fold(img_url))
           OR img_id > min(img_id) OVER (PARTITION BY property_id, img_order), 'unique', NULL)
    ] FROM property_images
    UNION ALL
    SELECT 'favorites', favorite_id, [
        IF(favorite_id IS NULL OR count(*) OVER (PARTITION BY favorite_id) > 1, 'primary_key', NULL),
        IF(favorite_id IS NULL OR user_id IS NULL OR property_id IS NULL
           OR created_at IS NULL, 'required', NULL),
        IF(favorite_id > min(favorite_id) OVER (PARTITION BY user_id, property_id), 'unique', NULL)
    ] FROM favorites
    UNION ALL
    SELECT 'inquiries', inquiry_id, [
        IF(trim(concat(message, phone_number), ' ') = '', 'check', NULL),
        IF(strlen(message) > 65535 OR length(phone_number) > 20, 'length', NULL),
        IF(inquiry_id IS NULL OR count(*) OVER (PARTITION BY inquiry_id) > 1, 'primary_key', NULL),
        IF(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
           OR property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM listings)
           OR agent_id IS NOT NULL AND agent_id NOT IN (SELECT user_id FROM users), 'reference', NULL),
        IF(inquiry_id IS NULL OR user_id IS NULL OR property_id IS NULL
           OR inquiry_at IS NULL, 'required', NULL)
    ] FROM inquiries
), names (table_name) AS (
    SELECT unnest(['users', 'listings', 'property_images', 'favorites', 'inquiries'])
), cells AS (
    SELECT table_name, unnest(['primary_key', 'unique', 'reference', 'required', 'length', 'range',
                               'enum', 'check']) AS rule_kind
    FROM names
)
SELECT table_name, rule_kind, count(broken) AS row_count,
       count(*) FILTER (list_contains(broken, rule_kind)) AS bad_rows,
       min(row_id) FILTER (list_contains(broken, rule_kind)) AS first_bad_id
FROM cells LEFT JOIN assessed USING (table_name)
GROUP BY ALL
