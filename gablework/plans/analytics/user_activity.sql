SELECT user_id, username,
       (SELECT count(*) FROM listings WHERE owner_id = u.user_id) AS listing_count,
       (SELECT count(*) FROM listings WHERE owner_id = u.user_id AND status = 'active')
           AS active_listing_count,
       (SELECT count(DISTINCT property_id) FROM favorites WHERE user_id = u.user_id)
           AS saved_listing_count,
       (SELECT count(*) FROM inquiries WHERE user_id = u.user_id) AS inquiry_count,
       (SELECT count(*) FROM inquiries WHERE agent_id = u.user_id) AS handled_count,
       greatest((SELECT max(listing_at) FROM listings WHERE owner_id = u.user_id),
                (SELECT max(created_at) FROM favorites WHERE user_id = u.user_id),
                (SELECT max(inquiry_at) FROM inquiries WHERE user_id = u.user_id)) AS last_activity_at
FROM users u
