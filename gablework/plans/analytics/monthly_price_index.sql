-- The least squares are found by fitting the markets and the months in turn, 200 times over.
WITH RECURSIVE cells AS (
    SELECT {'city': fold(city), 'type': property_type} AS market,
           date_trunc('month', listing_at)::DATE AS month_start,
           count(*) AS n, avg(ln(price::DOUBLE / sqft)) AS mean
    FROM listings WHERE price > 0 AND sqft > 0 GROUP BY ALL),
months AS (
    SELECT month_start, sum(n)::BIGINT AS listing_count, count(*) AS market_count
    FROM cells GROUP BY ALL),
base AS (SELECT month_start FROM months ORDER BY listing_count DESC, month_start LIMIT 1),
linked AS (
    FROM base
    UNION
    SELECT other.month_start FROM linked JOIN cells USING (month_start)
    JOIN cells other USING (market)),
fitted AS (
    SELECT 0 AS pass, month_start, 0::DOUBLE AS effect FROM months
    UNION ALL
    SELECT pass + 1, month_start, sum(n * (mean - market_effect)) / sum(n)
    FROM (SELECT *, sum(n * (mean - effect)) OVER own / sum(n) OVER own AS market_effect
          FROM fitted JOIN cells USING (month_start) WHERE pass < 200
          WINDOW own AS (PARTITION BY market))
    GROUP BY pass, month_start),
effects AS (SELECT month_start, effect FROM fitted JOIN linked USING (month_start) WHERE pass = 200)
SELECT months.*,
       100 * exp(effect - (SELECT effect FROM effects JOIN base USING (month_start))) AS price_index
FROM months LEFT JOIN effects USING (month_start)
