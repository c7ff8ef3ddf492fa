WITH priced AS (
    SELECT property_id, fold(city) AS city_key, property_type, bedrooms, sqft, price, status
    FROM listings
    WHERE price > 0 AND sqft > 0
)
SELECT a.property_id,
       row_number() OVER (PARTITION BY a.property_id ORDER BY abs(a.sqft - s.sqft), s.property_id)::INT
           AS row_no,
       s.property_id AS comparable_id, abs(a.sqft - s.sqft) AS sqft_difference,
       s.price AS comparable_price
FROM priced a JOIN priced s USING (city_key, property_type, bedrooms)
WHERE a.status = 'active' AND s.status = 'sold'
QUALIFY row_no <= 5
