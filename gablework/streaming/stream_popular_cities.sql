SELECT fold(city) AS city_key, min(city) AS city, count(*) AS listing_count,
       max(listing_at) AS latest_listing_at, count(*) > 1000 AS popular
FROM listings
GROUP BY 1
