SELECT row_number() OVER (ORDER BY price, property_id) AS row_no,
       property_id, address, city, price, property_type
FROM listings
WHERE status = 'active'
