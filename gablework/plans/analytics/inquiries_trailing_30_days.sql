WITH asked AS (
    SELECT fold(city) AS city_key, inquiry_at::DATE AS day, user_id
    FROM inquiries JOIN listings USING (property_id)
), calendar AS (
    SELECT city_key, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS inquiry_day
    FROM asked
    GROUP BY city_key
)
SELECT c.city_key, inquiry_day, count(*) FILTER (day = inquiry_day) AS inquiry_count,
       count(day) AS inquiries_30d, count(DISTINCT user_id) AS inquirers_30d
FROM calendar c
LEFT JOIN asked a ON a.city_key = c.city_key AND day BETWEEN inquiry_day - 29 AND inquiry_day
GROUP BY ALL
