WITH counted AS (
    SELECT user_id, username,
           (SELECT count(*) FROM listings WHERE owner_id = user_id) AS listing_count
    FROM users
)
SELECT row_number() OVER (ORDER BY listing_count DESC, user_id)::INT AS row_no, *
FROM counted
QUALIFY row_no <= 10
