WITH assessed AS (
    SELECT DISTINCT *, coalesce(
        owner_id IS NULL OR address IS NULL OR city IS NULL OR state IS NULL
        OR price IS NULL OR bedrooms IS NULL OR bathrooms IS NULL OR sqft IS NULL
        OR listing_at IS NULL OR status IS NULL OR property_type IS NULL
        OR length(address) > 255 OR length(city) > 100 OR length(state) > 100
        OR length(zipcode) > 20 OR strlen(description) > 65535
        OR price NOT BETWEEN -999999999999 AND 999999999999
        OR bedrooms NOT BETWEEN 0 AND 255 OR bathrooms NOT BETWEEN 0 AND 255
        OR sqft NOT BETWEEN 0 AND 4294967295
        OR fold(status) NOT IN ('ACTIVE', 'SOLD', 'PENDING')
        OR fold(property_type) NOT IN ('CONDO', 'HOUSE', 'APARTMENT', 'TOWNHOUSE', 'LAND')
        OR owner_id IS NOT NULL AND owner_id NOT IN (SELECT user_id FROM users),
        false) AS is_bad
    FROM incoming_listings
)
SELECT (SELECT coalesce(max(property_id), 0) FROM listings) + row_number() OVER (ORDER BY seq)
           AS property_id,
       owner_id, address, city, state, zipcode, price::DECIMAL(12, 0) AS price, description,
       bedrooms::SMALLINT AS bedrooms, bathrooms::SMALLINT AS bathrooms, sqft, listing_at,
       lower(fold(status)) AS status, lower(fold(property_type)) AS property_type
FROM assessed
WHERE batch_id NOT IN (SELECT batch_id FROM assessed WHERE is_bad)
