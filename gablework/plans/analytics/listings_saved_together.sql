WITH saves AS (
    SELECT DISTINCT user_id, property_id
    FROM favorites SEMI JOIN users USING (user_id) SEMI JOIN listings USING (property_id)
)
SELECT a.property_id,
       row_number() OVER (PARTITION BY a.property_id ORDER BY count(*) DESC, b.property_id)::INT
           AS row_no,
       b.property_id AS other_property_id, count(*) AS shared_users
FROM saves a JOIN saves b ON a.user_id = b.user_id AND a.property_id <> b.property_id
GROUP BY a.property_id, b.property_id
HAVING count(*) >= 2
QUALIFY row_no <= 10
