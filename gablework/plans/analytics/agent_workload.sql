WITH monthly AS (
    SELECT agent_id, date_trunc('month', inquiry_at)::DATE AS month_start, count(*) AS inquiry_count,
           count(DISTINCT user_id) AS inquirer_count, count(DISTINCT property_id) AS listing_count
    FROM inquiries
    WHERE agent_id IS NOT NULL
    GROUP BY ALL
)
SELECT agent_id, month_start, username AS agent_name, inquiry_count, inquirer_count, listing_count,
       inquiry_count / sum(inquiry_count) OVER (PARTITION BY month_start) AS month_share
FROM monthly LEFT JOIN users ON user_id = agent_id
