WITH held (column_name, folded_value, user_id) AS (
    SELECT 'username', fold(username), user_id FROM users
    UNION ALL SELECT 'email', fold(email), user_id FROM users
)
SELECT column_name, folded_value, count(*) AS row_count,
       min(user_id) AS first_user_id, max(user_id) AS last_user_id
FROM held
GROUP BY ALL
HAVING count(*) > 1
