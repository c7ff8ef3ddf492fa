WITH assessed AS (
    SELECT DISTINCT *, coalesce(
        user_id IS NULL OR property_id IS NULL OR inquiry_at IS NULL
        OR strlen(message) > 65535 OR length(phone_number) > 20
        OR trim(concat(message, phone_number), ' ') = ''
        OR user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
        OR property_id IS NOT NULL AND property_id NOT IN (SELECT property_id FROM listings)
        OR agent_id IS NOT NULL AND agent_id NOT IN (SELECT user_id FROM users),
        false) AS is_bad
    FROM incoming_inquiries
), loaded AS (
    SELECT seq,
           (SELECT coalesce(max(inquiry_id), 0) FROM inquiries) + row_number() OVER (ORDER BY seq) AS id
    FROM assessed
    WHERE batch_id NOT IN (SELECT batch_id FROM assessed WHERE is_bad)
)
SELECT batch_id, count(*) AS offered_rows, count(*) FILTER (is_bad) AS bad_rows,
       count(id) AS loaded_rows, min(id) AS first_id, max(id) AS last_id
FROM assessed LEFT JOIN loaded USING (seq)
GROUP BY batch_id
