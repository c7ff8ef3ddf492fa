WITH latest AS (
    SELECT seq, owner_id, fold(city) AS city_key, fold(address) AS address_key, address, price,
           lower(fold(status)) AS status, listing_at
    FROM incoming_listings
    WHERE NOT coalesce(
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
        false)
    QUALIFY row_number() OVER (PARTITION BY owner_id, city_key, address_key ORDER BY seq DESC) = 1
), homes AS (
    SELECT *, fold(city) AS city_key, fold(address) AS address_key FROM listings
)
SELECT property_id, owner_id, h.address, coalesce(o.price, h.price)::DECIMAL(12, 0) AS price,
       coalesce(o.status, h.status) AS status, h.listing_at,
       IF(seq IS NULL OR (o.price = h.price AND o.status IS NOT DISTINCT FROM h.status),
          'unchanged', 'updated') AS outcome
FROM homes h LEFT JOIN latest o USING (owner_id, city_key, address_key)
UNION ALL
SELECT (SELECT coalesce(max(property_id), 0) FROM listings) + row_number() OVER (ORDER BY seq),
       owner_id, address, price::DECIMAL(12, 0), status, listing_at, 'inserted'
FROM latest ANTI JOIN homes USING (owner_id, city_key, address_key)
