WITH kept AS (
    SELECT img_id, property_id, img_url, img_order AS old_order
    FROM property_images
    QUALIFY row_number() OVER (PARTITION BY property_id, fold(img_url) ORDER BY img_order, img_id) = 1
)
SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY old_order, img_id) AS img_order
FROM kept
