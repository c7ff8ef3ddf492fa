WITH assessed (table_name, seq, batch_id, broken) AS (
    SELECT 'incoming_users', seq, batch_id, [
        IF(trim(username || email, ' ') = '', 'check', NULL),
        IF(length(username) > 50 OR length(email) > 100 OR length(password_hash) > 255
           OR length(phone_number) > 20, 'length', NULL),
        IF(username IS NULL OR email IS NULL OR password_hash IS NULL OR created_at IS NULL, 'required', NULL)
    ] FROM incoming_users
    UNION
    SELECT 'incoming_listings', seq, batch_id, [
        IF(fold(status) NOT IN ('ACTIVE', 'SOLD', 'PENDING')
           OR fold(property_type) NOT IN ('CONDO', 'HOUSE', 'APARTMENT', 'TOWNHOUSE', 'LAND'), 'enum', NULL),
        IF(length(address) > 255 OR length(city) > 100 OR length(state) > 100
           OR length(zipcode) > 20 OR strlen(description) > 65535, 'length', NULL),
        IF(price NOT BETWEEN -999999999999 AND 999999999999
           OR bedrooms NOT BETWEEN 0 AND 255 OR bathrooms NOT BETWEEN 0 AND 255
           OR sqft NOT BETWEEN 0 AND 4294967295, 'range', NULL),
        IF(owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM users), 'reference', NULL),
        IF(owner_id IS NULL OR address IS NULL OR city IS NULL OR state IS NULL
           OR price IS NULL OR bedrooms IS NULL OR bathrooms IS NULL OR sqft IS NULL
           OR listing_at IS NULL OR status IS NULL OR property_type IS NULL, 'required', NULL)
    ] FROM incoming_listings
    UNION
    SELECT 'incoming_images', seq, batch_id, [
        IF(img_order <= 0, 'check', NULL),
        IF(length(img_url) > 255 OR length(alt_text) > 255, 'length', NULL),
        IF(img_order NOT BETWEEN 0 AND 4294967295, 'range', NULL),
        IF(property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM listings), 'reference', NULL),
        IF(property_id IS NULL OR img_url IS NULL OR img_order IS NULL, 'required', NULL)
    ] FROM incoming_images
    UNION
    SELECT 'incoming_favorites', seq, batch_id, [
        IF(user_id IS NULL OR property_id IS NULL OR created_at IS NULL, 'required', NULL)
    ] FROM incoming_favorites
    UNION
    SELECT 'incoming_inquiries', seq, batch_id, [
        IF(trim(concat(message, phone_number), ' ') = '', 'check', NULL),
        IF(strlen(message) > 65535 OR length(phone_number) > 20, 'length', NULL),
        IF(user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
           OR property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM listings)
           OR agent_id IS NOT NULL AND agent_id NOT IN (SELECT user_id FROM users), 'reference', NULL),
        IF(user_id IS NULL OR property_id IS NULL OR inquiry_at IS NULL, 'required', NULL)
    ] FROM incoming_inquiries
)
SELECT table_name, seq, batch_id, list_aggregate(broken, 'string_agg', ',') AS reasons
FROM assessed
WHERE list_count(broken) > 0
