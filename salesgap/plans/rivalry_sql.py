"""DuckDB statements of the results in ``rivalry``. They pair sellers by brute force, to check the jobs that do not."""

from salesgap.plans.sellers_sql import HELD_SHARES

SELLER_OVERLAP_PAIRS = f"""
WITH ranges AS (
    SELECT *, count(*) OVER (PARTITION BY seller_name) AS products
    FROM (SELECT DISTINCT seller_name, product_id FROM ({HELD_SHARES})))
SELECT a.seller_name AS seller_a, b.seller_name AS seller_b, a.products AS products_a, b.products AS products_b,
       count(*) AS shared_products, count(*) / (a.products + b.products - count(*)) AS overlap
FROM ranges a JOIN ranges b ON a.product_id = b.product_id AND a.seller_name < b.seller_name
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3"""

SELLER_NETWORKS = f"""
WITH RECURSIVE pairs AS (FROM ({SELLER_OVERLAP_PAIRS}) WHERE overlap >= 0.25),
edges AS (SELECT seller_a AS one, seller_b AS other FROM pairs UNION ALL SELECT seller_b, seller_a FROM pairs),
reached AS (
    SELECT seller_name, seller_name AS member FROM ({HELD_SHARES})
    UNION SELECT seller_name, other FROM reached JOIN edges ON one = member)
SELECT seller_name, min(member) AS network, count(*) AS network_size,
       (SELECT count(*) FROM edges WHERE one = seller_name) AS links
FROM reached GROUP BY seller_name"""

SHARE_TRANSFER_MATRIX = f"""
WITH held AS ({HELD_SHARES}),
later AS (SELECT product_id, period, seller_name, buy_box_percent AS new_percent FROM held),
earlier AS (SELECT product_id, period + 7 AS period, seller_name, buy_box_percent AS old_percent FROM held),
moves AS (
    SELECT product_id, period, seller_name, coalesce(new_percent, 0) - coalesce(old_percent, 0) AS move,
           greatest(sum(greatest(move, 0)) OVER listing, sum(greatest(-move, 0)) OVER listing) AS moved
    FROM later FULL JOIN earlier USING (product_id, period, seller_name)
    WINDOW listing AS (PARTITION BY product_id, period)
    QUALIFY count(new_percent) OVER listing > 0 AND count(old_percent) OVER listing > 0)
SELECT loser.seller_name AS from_seller, gainer.seller_name AS to_seller, count(*) AS transitions,
       sum(-loser.move * gainer.move / loser.moved) AS points
FROM moves loser JOIN moves gainer USING (product_id, period)
WHERE loser.move < 0 AND gainer.move > 0 GROUP BY ALL"""
