SELECT fold(city) AS city_key, property_type,
       row_number() OVER (PARTITION BY city_key, property_type ORDER BY price, property_id)::INT
           AS row_no,
       property_id, address, price
FROM listings
WHERE status = 'active'
QUALIFY row_no <= 10
