SELECT property_id, first_value(property_id) OVER posts AS first_property_id,
       row_number() OVER posts AS post_no,
       count(*) OVER (PARTITION BY fold(city), fold(address), property_type) AS post_count,
       (price - lag(price) OVER posts)::BIGINT AS price_change,
       owner_id = lag(owner_id) OVER posts AS same_owner
FROM listings
WINDOW posts AS (PARTITION BY fold(city), fold(address), property_type ORDER BY listing_at, property_id)
QUALIFY post_count > 1
