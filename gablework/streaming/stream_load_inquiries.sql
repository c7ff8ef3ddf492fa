SELECT DISTINCT seq, user_id, property_id, inquiry_at, CASE
    WHEN user_id IS NULL OR property_id IS NULL OR inquiry_at IS NULL
         OR strlen(message) > 65535 OR length(phone_number) > 20
         OR trim(concat(message, phone_number), ' ') = '' THEN 'invalid'
    WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
    WHEN property_id NOT IN (SELECT property_id FROM listings) THEN 'unknown_listing'
    WHEN agent_id IS NOT NULL AND agent_id NOT IN (SELECT user_id FROM users) THEN 'unknown_agent'
    ELSE 'accepted'
END AS outcome
FROM incoming_inquiries
