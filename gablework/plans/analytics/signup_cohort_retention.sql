WITH members AS (
    SELECT user_id, created_at, date_trunc('month', created_at)::DATE AS cohort_month
    FROM users WHERE created_at <= '2024-02-15 12:00:00'),
actions (user_id, moment) AS (
    SELECT owner_id, listing_at FROM listings
    UNION ALL SELECT user_id, created_at FROM favorites
    UNION ALL SELECT user_id, inquiry_at FROM inquiries),
counted AS (
    SELECT user_id, cohort_month, date_diff('month', cohort_month, moment) AS months_since,
           moment = min(moment) OVER (PARTITION BY user_id) AS is_first
    FROM actions JOIN members USING (user_id)
    WHERE moment BETWEEN created_at AND '2024-02-15 12:00:00'),
grid AS (
    SELECT cohort_month, count(*) AS cohort_size,
           unnest(generate_series(date_diff('month', cohort_month, DATE '2024-02-15')))
               AS months_since
    FROM members GROUP BY cohort_month)
SELECT cohort_month, months_since::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (is_first) AS first_time_users,
       active_users / cohort_size AS retention_rate
FROM grid LEFT JOIN counted USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
