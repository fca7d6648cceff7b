"""DuckDB reference queries for ``sellers``, using the default run parameters."""

from salesgap.functions.values_sql import FEED_ROWS

MAIN_SHARES = f"""
SELECT product_id, seller_name, buy_box_percent, moment::DATE AS period, reporting_range, loaded_at
FROM ({FEED_ROWS}) WHERE marketplace = 'Main' AND moment = moment::DATE"""

WEEKLY_SHARES = f"SELECT * EXCLUDE (reporting_range) FROM ({MAIN_SHARES}) WHERE reporting_range = 'Weekly'"

LAST_LOADED_SHARES = f"""
SELECT * FROM ({MAIN_SHARES}) WHERE product_id <> '' AND seller_name <> ''
QUALIFY row_number() OVER (PARTITION BY product_id, seller_name, period, reporting_range
                           ORDER BY loaded_at DESC NULLS LAST, buy_box_percent DESC NULLS LAST) = 1"""

BUY_BOX_CURRENT_SHARES = f"""
SELECT product_id, seller_name, period, buy_box_percent, loaded_at
FROM ({LAST_LOADED_SHARES}) WHERE reporting_range = 'Weekly'"""

HELD_SHARES = f"""
SELECT *, buy_box_percent / sum(buy_box_percent) OVER (PARTITION BY product_id, period) AS share
FROM ({BUY_BOX_CURRENT_SHARES}) WHERE buy_box_percent > 0"""

BUY_BOX_LEADERS = f"""
WITH listings AS (
    SELECT product_id, period, count(*) AS sellers,
           first(seller_name ORDER BY buy_box_percent DESC, seller_name) AS leader,
           max(buy_box_percent) AS leader_percent, sum(share * share) AS concentration
    FROM ({HELD_SHARES}) GROUP BY ALL)
SELECT a.*, b.leader AS previous_leader, a.leader <> b.leader AS changed
FROM listings a LEFT JOIN listings b ON a.product_id = b.product_id AND a.period = b.period + 7"""

SELLER_TENURE_SPELLS = f"""
WITH held AS (SELECT * FROM ({HELD_SHARES}) WHERE dayofweek(period) = 0),
starts AS (
    SELECT * FROM held QUALIFY lag(period) OVER (PARTITION BY product_id, seller_name ORDER BY period)
                               IS DISTINCT FROM period - 7)
SELECT held.product_id, held.seller_name, starts.period AS first_period, max(held.period) AS last_period,
       count(*) AS weeks, avg(held.buy_box_percent) AS mean_percent,
       max(held.period) = (SELECT max(period) FROM held) AS ongoing
FROM held ASOF JOIN starts
  ON held.product_id = starts.product_id AND held.seller_name = starts.seller_name AND held.period >= starts.period
GROUP BY 1, 2, 3"""

# DuckDB's upper() maps characters one-to-one, so expand the German sharp s to "SS" first.
SELLER_NAME_VARIANTS = """
SELECT seller_name, row_count,
       first_value(seller_name) OVER (PARTITION BY spelling ORDER BY row_count DESC, seller_name) AS canonical_name,
       count(*) OVER (PARTITION BY spelling) AS variants
FROM (SELECT buy_box_winning_seller AS seller_name, count(*) AS row_count,
             upper(replace(regexp_replace(trim(nfc_normalize(seller_name), ' '), ' +', ' ', 'g'), 'ß', 'SS'))
                 AS spelling
      FROM buy_box WHERE seller_name IS NOT NULL GROUP BY 1)"""

SELLER_MARKETPLACE_PRESENCE = f"""
WITH wins AS (
    SELECT DISTINCT seller_name, product_id, marketplace FROM ({FEED_ROWS})
    WHERE reporting_range = 'Weekly' AND moment = '2025-03-30' AND buy_box_percent > 0
      AND seller_name IS NOT NULL AND product_id IS NOT NULL),
on_main AS (SELECT seller_name, product_id FROM wins WHERE marketplace = 'Main')
SELECT wins.seller_name, marketplace, count(*) AS products,
       (SELECT count(*) FROM on_main m WHERE m.seller_name = wins.seller_name) AS main_products,
       count(on_main.product_id) AS common_products
FROM wins LEFT JOIN on_main USING (seller_name, product_id) WHERE marketplace <> 'Main' GROUP BY 1, 2"""
