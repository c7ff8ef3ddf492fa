SELECT row_number() OVER (ORDER BY price, property_id)::INT AS row_no,
       property_id, address, city, price, property_type
FROM listings
WHERE status = 'active'
ORDER BY row_no
LIMIT 10
