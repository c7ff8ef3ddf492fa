SELECT favorite_id, inquiry_id, user_id, property_id,
       date_diff('second', created_at, inquiry_at) AS delay_seconds
FROM favorites JOIN inquiries USING (user_id, property_id)
WHERE inquiry_at BETWEEN created_at AND created_at + INTERVAL 7 DAY
