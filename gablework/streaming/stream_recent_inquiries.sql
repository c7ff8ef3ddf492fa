SELECT fold(city) AS city_key,
       row_number() OVER (PARTITION BY city_key ORDER BY inquiry_at DESC, inquiry_id)::INT AS row_no,
       inquiry_id, username, address, message, inquiry_at
FROM inquiries JOIN users USING (user_id) JOIN listings USING (property_id)
WHERE inquiry_at >= TIMESTAMP '2024-01-16 12:00:00' AND coalesce(status, 'active') = 'active'
QUALIFY row_no <= 10
