WITH RECURSIVE links AS (
    SELECT unnest([art_a, art_b]) AS art_id, unnest([art_b, art_a]) AS partner
    FROM basket_pairs
    WHERE 20 * baskets_both >= baskets_a AND 20 * baskets_both >= baskets_b
),
reachable (origin, art_id) AS (
    SELECT DISTINCT art_id, art_id FROM basket_items
    UNION
    SELECT origin, partner FROM reachable JOIN links USING (art_id)
)
SELECT
    origin AS art_id,
    min(art_id) AS group_id,
    count(*) AS group_size,
    (SELECT count(*) FROM links WHERE partner = origin) AS link_count
FROM reachable
GROUP BY origin
