WITH ranked (report, row_no, label, figure) AS (
    SELECT 'cheapest_listings', row_number() OVER (ORDER BY price, property_id), address, price
    FROM listings
    WHERE status = 'active'
    UNION ALL
    SELECT 'listings_per_user', row_number() OVER (ORDER BY count(owner_id) DESC, user_id),
           username, count(owner_id)
    FROM users LEFT JOIN listings ON owner_id = user_id
    GROUP BY user_id, username
    UNION ALL
    SELECT 'popular_cities', row_number() OVER (ORDER BY count(*) DESC, city_key), min(city), count(*)
    FROM (SELECT city, fold(city) AS city_key FROM listings)
    GROUP BY city_key
    HAVING count(*) > 1000
    UNION ALL
    SELECT 'favorite_listings', row_number() OVER (ORDER BY fold(username), favorite_id),
           username, price
    FROM favorites JOIN users USING (user_id) JOIN listings USING (property_id)
    UNION ALL
    SELECT 'most_photographed', row_number() OVER (ORDER BY count(img_id) DESC, property_id),
           address, count(img_id)
    FROM listings LEFT JOIN property_images USING (property_id)
    GROUP BY property_id, address
    UNION ALL
    SELECT 'recent_inquiries', row_number() OVER (ORDER BY inquiry_at DESC, inquiry_id),
           username, inquiry_id
    FROM inquiries JOIN users USING (user_id) JOIN listings USING (property_id)
    WHERE inquiry_at >= TIMESTAMP '2024-01-16 12:00:00' AND coalesce(status, 'active') = 'active'
)
SELECT report, row_no::INT AS row_no, label, figure::BIGINT AS figure
FROM ranked
WHERE row_no <= 10
