WITH ids (table_name, id) AS (
    SELECT 'users', user_id FROM users
    UNION ALL SELECT 'listings', property_id FROM listings
    UNION ALL SELECT 'property_images', img_id FROM property_images
    UNION ALL SELECT 'favorites', favorite_id FROM favorites
    UNION ALL SELECT 'inquiries', inquiry_id FROM inquiries
), gaps AS (
    SELECT *, lead(id) OVER (PARTITION BY table_name ORDER BY id) - id - 1 AS gap FROM ids
), names (table_name) AS (
    SELECT unnest(['users', 'listings', 'property_images', 'favorites', 'inquiries'])
)
SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id,
       coalesce(sum(gap), 0)::BIGINT AS missing_ids,
       count(*) FILTER (gap > 0) AS gap_count,
       coalesce(max(gap), 0) AS longest_gap,
       first(id + 1 ORDER BY gap DESC, id) FILTER (gap > 0) AS longest_gap_start
FROM names LEFT JOIN gaps USING (table_name)
GROUP BY table_name
