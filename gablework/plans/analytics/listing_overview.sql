SELECT property_id, city, price, status,
       (SELECT username FROM users WHERE user_id = owner_id) AS owner_name,
       (SELECT count(*) FROM property_images WHERE property_id = l.property_id) AS image_count,
       (SELECT first(img_url ORDER BY img_order, img_id) FROM property_images
        WHERE property_id = l.property_id) AS cover_url,
       (SELECT count(DISTINCT user_id) FROM favorites WHERE property_id = l.property_id) AS saver_count,
       (SELECT count(*) FROM inquiries WHERE property_id = l.property_id) AS inquiry_count,
       (SELECT max(inquiry_at) FROM inquiries WHERE property_id = l.property_id) AS last_inquiry_at
FROM listings l
