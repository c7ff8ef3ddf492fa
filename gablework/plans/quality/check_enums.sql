WITH offered (seq, column_name, offered_value, listed) AS (
    SELECT seq, 'status', status, ['ACTIVE', 'SOLD', 'PENDING'] FROM incoming_listings
    UNION
    SELECT seq, 'property_type', property_type, ['CONDO', 'HOUSE', 'APARTMENT', 'TOWNHOUSE', 'LAND']
    FROM incoming_listings
), assessed AS (
    SELECT *, list_contains(listed, fold(offered_value)) AS allowed FROM offered
)
SELECT column_name, offered_value, allowed,
       CASE WHEN allowed THEN lower(fold(offered_value)) END AS stored_value,
       count(*) AS row_count
FROM assessed
WHERE offered_value IS NOT NULL
GROUP BY ALL
