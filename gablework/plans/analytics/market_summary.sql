WITH grains (grain, city_key, property_type, status, price, sqft) AS (
    SELECT 'city_type', fold(city), property_type, status, price, sqft FROM listings
    UNION ALL SELECT 'city', fold(city), '*', status, price, sqft FROM listings
    UNION ALL SELECT 'all', '*', '*', status, price, sqft FROM listings
), gathered AS (
    SELECT grain, city_key, property_type, count(*) AS listing_count,
           count(*) FILTER (status = 'active') AS active_count,
           count(*) FILTER (status = 'sold') AS sold_count,
           list_sort(list(price) FILTER (price > 0 AND sqft > 0)) AS prices,
           list_sort(list(price::DOUBLE / nullif(sqft, 0)) FILTER (price > 0 AND sqft > 0)) AS ratios
    FROM grains
    GROUP BY ALL
)
SELECT * EXCLUDE (prices, ratios),
       prices[(len(prices) + 1) // 2] AS median_price,
       ratios[(len(ratios) + 1) // 2] AS median_price_per_sqft
FROM gathered
