SELECT 'incoming_users' AS table_name,
       unnest(['username', 'email', 'password_hash', 'created_at']) AS column_name,
       count(*) AS offered_rows,
       count(*) - unnest([count(username), count(email), count(password_hash),
                          count(created_at)]) AS null_rows,
       unnest([min(seq) FILTER (username IS NULL), min(seq) FILTER (email IS NULL),
               min(seq) FILTER (password_hash IS NULL), min(seq) FILTER (created_at IS NULL)]) AS first_seq
FROM (SELECT DISTINCT * FROM incoming_users)
UNION ALL
SELECT 'incoming_listings' AS table_name,
       unnest(['owner_id', 'address', 'city', 'state', 'price', 'bedrooms', 'bathrooms',
               'sqft', 'listing_at', 'status', 'property_type']) AS column_name,
       count(*) AS offered_rows,
       count(*) - unnest([count(owner_id), count(address), count(city), count(state),
                          count(price), count(bedrooms), count(bathrooms), count(sqft),
                          count(listing_at), count(status), count(property_type)]) AS null_rows,
       unnest([min(seq) FILTER (owner_id IS NULL), min(seq) FILTER (address IS NULL),
               min(seq) FILTER (city IS NULL), min(seq) FILTER (state IS NULL),
               min(seq) FILTER (price IS NULL), min(seq) FILTER (bedrooms IS NULL),
               min(seq) FILTER (bathrooms IS NULL), min(seq) FILTER (sqft IS NULL),
               min(seq) FILTER (listing_at IS NULL), min(seq) FILTER (status IS NULL),
               min(seq) FILTER (property_type IS NULL)]) AS first_seq
FROM (SELECT DISTINCT * FROM incoming_listings)
UNION ALL
SELECT 'incoming_images' AS table_name,
       unnest(['property_id', 'img_url', 'img_order']) AS column_name,
       count(*) AS offered_rows,
       count(*) - unnest([count(property_id), count(img_url), count(img_order)]) AS null_rows,
       unnest([min(seq) FILTER (property_id IS NULL), min(seq) FILTER (img_url IS NULL),
               min(seq) FILTER (img_order IS NULL)]) AS first_seq
FROM (SELECT DISTINCT * FROM incoming_images)
UNION ALL
SELECT 'incoming_favorites' AS table_name,
       unnest(['user_id', 'property_id', 'created_at']) AS column_name,
       count(*) AS offered_rows,
       count(*) - unnest([count(user_id), count(property_id), count(created_at)]) AS null_rows,
       unnest([min(seq) FILTER (user_id IS NULL), min(seq) FILTER (property_id IS NULL),
               min(seq) FILTER (created_at IS NULL)]) AS first_seq
FROM (SELECT DISTINCT * FROM incoming_favorites)
UNION ALL
SELECT 'incoming_inquiries' AS table_name,
       unnest(['user_id', 'property_id', 'inquiry_at']) AS column_name,
       count(*) AS offered_rows,
       count(*) - unnest([count(user_id), count(property_id), count(inquiry_at)]) AS null_rows,
       unnest([min(seq) FILTER (user_id IS NULL), min(seq) FILTER (property_id IS NULL),
               min(seq) FILTER (inquiry_at IS NULL)]) AS first_seq
FROM (SELECT DISTINCT * FROM incoming_inquiries)
