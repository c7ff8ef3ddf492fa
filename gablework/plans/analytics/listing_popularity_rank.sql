WITH RECURSIVE pairs AS (
    SELECT * FROM (SELECT user_id, property_id FROM favorites
                   UNION SELECT user_id, property_id FROM inquiries)
    SEMI JOIN users USING (user_id)
    SEMI JOIN listings USING (property_id)
), arcs AS (
    SELECT *, count(*) OVER (PARTITION BY is_listing, node) AS degree
    FROM (SELECT false AS is_listing, user_id AS node, property_id AS neighbour FROM pairs
          UNION ALL SELECT true, property_id, user_id FROM pairs)
), scores (step, is_listing, node, neighbours, score) AS (
    SELECT DISTINCT 0, is_listing, node, degree, 1::DOUBLE FROM arcs
    UNION ALL
    SELECT step + 1, NOT is_listing, neighbour, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN arcs USING (is_listing, node)
    WHERE step < 20
    GROUP BY step, is_listing, neighbour
)
SELECT node AS property_id, neighbours AS user_count, score
FROM scores
WHERE step = 20 AND is_listing
