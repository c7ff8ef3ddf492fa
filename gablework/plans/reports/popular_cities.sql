WITH counted AS (
    SELECT fold(city) AS city_key, min(city) AS city, count(*) AS listing_count
    FROM listings
    GROUP BY 1
)
SELECT row_number() OVER (ORDER BY listing_count DESC, city_key)::INT AS row_no, city, listing_count
FROM counted
WHERE listing_count > 1000
QUALIFY row_no <= 10
