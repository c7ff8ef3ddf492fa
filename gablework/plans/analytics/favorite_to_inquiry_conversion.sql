WITH saves AS (
    SELECT user_id, property_id, min(created_at) AS saved_at FROM favorites GROUP BY ALL
), followed AS (
    SELECT property_id, (
        SELECT min(date_diff('second', saved_at, inquiry_at))
        FROM inquiries i
        WHERE i.user_id = s.user_id AND i.property_id = s.property_id
          AND inquiry_at BETWEEN saved_at AND saved_at + INTERVAL 7 DAY
    ) AS delay
    FROM saves s
)
SELECT fold(city) AS city_key, property_type, count(*) AS save_count, count(delay) AS converted_count,
       count(delay) / count(*) AS conversion_rate, avg(delay) AS mean_delay_seconds
FROM followed JOIN listings USING (property_id)
GROUP BY ALL
