SELECT inquiry_id, username, property_id, address, message, inquiry_at
FROM inquiries JOIN users USING (user_id) JOIN listings USING (property_id)
WHERE inquiry_at >= TIMESTAMP '2024-01-16 12:00:00' AND coalesce(status, 'active') = 'active'
