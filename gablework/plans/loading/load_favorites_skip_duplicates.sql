WITH accepted AS (
    SELECT user_id, property_id, min(seq) AS seq, arg_min(created_at, seq) AS created_at
    FROM incoming_favorites ANTI JOIN favorites USING (user_id, property_id)
    WHERE user_id IS NOT NULL AND property_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id, property_id
)
SELECT (SELECT coalesce(max(favorite_id), 0) FROM favorites) + row_number() OVER (ORDER BY seq)
           AS favorite_id,
       user_id, property_id, created_at
FROM accepted
