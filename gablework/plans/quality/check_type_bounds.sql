WITH measures AS (
    UNPIVOT (
        SELECT 'incoming_users' AS table_name, seq, length(username) AS username,
               length(email) AS email, length(password_hash) AS password_hash,
               length(phone_number) AS phone_number
        FROM incoming_users
        UNION ALL BY NAME
        SELECT 'incoming_listings' AS table_name, seq, length(address) AS address,
               length(city) AS city, length(state) AS state, length(zipcode) AS zipcode, price,
               strlen(description) AS description, bedrooms, bathrooms, sqft
        FROM incoming_listings
        UNION ALL BY NAME
        SELECT 'incoming_images' AS table_name, seq, length(img_url) AS img_url, img_order,
               length(alt_text) AS alt_text
        FROM incoming_images
        UNION ALL BY NAME
        SELECT 'incoming_inquiries' AS table_name, seq, strlen(message) AS message,
               length(phone_number) AS phone_number
        FROM incoming_inquiries
    ) ON COLUMNS(* EXCLUDE (table_name, seq)) INTO NAME column_name VALUE measured
), limits AS (
    SELECT unnest(names) AS column_name, rule_kind, low, high
    FROM (VALUES
        (['zipcode', 'phone_number'], 'length', 0, 20),
        (['username'], 'length', 0, 50),
        (['email', 'city', 'state'], 'length', 0, 100),
        (['password_hash', 'address', 'img_url', 'alt_text'], 'length', 0, 255),
        (['description', 'message'], 'length', 0, 65535),
        (['bedrooms', 'bathrooms'], 'range', 0, 255),
        (['sqft', 'img_order'], 'range', 0, 4294967295),
        (['price'], 'range', -999999999999, 999999999999)
    ) declared (names, rule_kind, low, high)
)
SELECT DISTINCT table_name, seq, column_name, rule_kind, measured::BIGINT AS measured
FROM measures JOIN limits USING (column_name)
WHERE measured NOT BETWEEN low AND high
