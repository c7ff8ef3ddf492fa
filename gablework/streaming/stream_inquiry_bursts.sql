WITH marked AS (
    SELECT *, inquiry_at > lag(inquiry_at) OVER (PARTITION BY user_id ORDER BY inquiry_at)
                           + INTERVAL 30 MINUTE AS is_start
    FROM inquiries
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY inquiry_at) AS burst
    FROM marked
)
SELECT user_id, min(inquiry_at) AS first_at, max(inquiry_at) AS last_at, count(*) AS inquiry_count,
       count(DISTINCT property_id) AS listing_count
FROM numbered
GROUP BY user_id, burst
HAVING count(*) >= 3
