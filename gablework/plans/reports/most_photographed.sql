WITH counted AS (
    SELECT property_id, address, city, price,
           (SELECT count(*) FROM property_images i WHERE i.property_id = l.property_id) AS image_count
    FROM listings l
)
SELECT row_number() OVER (ORDER BY image_count DESC, property_id)::INT AS row_no, *
FROM counted
QUALIFY row_no <= 10
