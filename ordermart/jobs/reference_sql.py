"""DuckDB SQL stating what several jobs return, over views named like the snapshots.

These are independent formulations (window functions where the jobs use
combinable aggregates) used to test the Spark plans; they are not used by the
jobs themselves.
"""

# Survivor per order_id: first by the seven other columns, ascending, NULLs last.
SURVIVING_ORDERS = """
surviving_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id ORDER BY
        customer_id ASC NULLS LAST, order_status ASC NULLS LAST,
        order_purchase_timestamp ASC NULLS LAST, order_approved_at ASC NULLS LAST,
        order_delivered_carrier_date ASC NULLS LAST, order_delivered_customer_date ASC NULLS LAST,
        order_estimated_delivery_date ASC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1
),
dated_orders AS (
  SELECT *, CAST(order_purchase_timestamp AS DATE) AS order_date,
         CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
         CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month
  FROM surviving_orders WHERE order_purchase_timestamp IS NOT NULL
)"""

# Review text parsed strictly: whole numbers and zero-padded 'yyyy-MM-dd HH:mm:ss' only.
PARSED_REVIEWS = r"""
parsed_reviews AS (
  SELECT review_id, order_id,
    CASE WHEN regexp_full_match(regexp_replace(review_score, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_replace(review_score, '^\s+|\s+$', '', 'g') AS INTEGER) END AS review_score,
    review_comment_title, review_comment_message,
    CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
    CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
         THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp
  FROM order_reviews
)"""

# Staged children of every dated order, and the sales fact of every year.
ALL_YEAR_FACTS = SURVIVING_ORDERS + "," + PARSED_REVIEWS + """,
items AS (
  SELECT i.*, o.order_year, o.order_month FROM order_items i JOIN dated_orders o USING (order_id)
),
payments AS (
  SELECT p.*, o.order_purchase_timestamp, o.order_year, o.order_month
  FROM order_payments p JOIN dated_orders o USING (order_id)
),
reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT r.*, o.order_year, o.order_month, row_number() OVER (
      PARTITION BY o.order_year, r.review_id ORDER BY
        r.review_answer_timestamp DESC NULLS LAST, r.order_id ASC NULLS LAST,
        r.review_score ASC NULLS LAST, r.review_comment_title ASC NULLS LAST,
        r.review_comment_message ASC NULLS LAST, r.review_creation_date ASC NULLS LAST) AS rn
    FROM parsed_reviews r JOIN dated_orders o USING (order_id)) WHERE rn = 1
),
sales AS (
  SELECT o.order_id, o.customer_id, o.order_date,
         it.total_price, it.total_freight_value, it.item_count,
         pa.total_payment_value, pa.payment_method_count, rv.review_score,
         o.order_year, o.order_month
  FROM dated_orders o
  LEFT JOIN (SELECT order_id, sum(price) AS total_price, sum(freight_value) AS total_freight_value,
                    count(*) AS item_count FROM items GROUP BY order_id) it USING (order_id)
  LEFT JOIN (SELECT order_id, sum(payment_value) AS total_payment_value,
                    count(*) AS payment_method_count FROM payments GROUP BY order_id) pa USING (order_id)
  LEFT JOIN (SELECT order_id, avg(review_score) AS review_score FROM reviews GROUP BY order_id) rv USING (order_id)
)"""

DEDUPE_ORDERS_SNAPSHOT = "WITH " + SURVIVING_ORDERS + """
SELECT s.*, c.copies FROM surviving_orders s
JOIN (SELECT order_id, count(*) AS copies FROM shop_orders GROUP BY order_id) c USING (order_id)
"""

STAGED_ORDERS_2017 = "WITH " + SURVIVING_ORDERS + "\nSELECT * FROM dated_orders WHERE order_year = 2017"

STAGED_ITEMS_2017 = "WITH " + ALL_YEAR_FACTS + "\nSELECT * FROM items WHERE order_year = 2017"

STAGED_PAYMENTS_2017 = "WITH " + ALL_YEAR_FACTS + "\nSELECT * FROM payments WHERE order_year = 2017"

STAGED_REVIEWS_2017 = "WITH " + ALL_YEAR_FACTS + "\nSELECT * FROM reviews WHERE order_year = 2017"

SALES_FACT_2017 = "WITH " + ALL_YEAR_FACTS + "\nSELECT * FROM sales WHERE order_year = 2017"

SALES_FACT_2017_WAREHOUSE_TYPES = "WITH " + ALL_YEAR_FACTS + """
SELECT order_id, customer_id, order_date,
  CAST(total_price AS DECIMAL(10,2)) AS total_price,
  CAST(total_freight_value AS DECIMAL(10,2)) AS total_freight_value,
  CAST(item_count AS INTEGER) AS item_count,
  CAST(total_payment_value AS DECIMAL(10,2)) AS total_payment_value,
  CAST(payment_method_count AS INTEGER) AS payment_method_count,
  CAST(review_score AS INTEGER) AS review_score
FROM sales WHERE order_year = 2017
"""

PARSED_REVIEW_FIELDS = "WITH " + PARSED_REVIEWS + """
SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM parsed_reviews
"""

# Trim U+0020 only, then one row per customer id by the remaining columns.
CUSTOMER_DIMENSION = """
SELECT * EXCLUDE (rn) FROM (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         trim(customer_city, ' ') AS customer_city, trim(customer_state, ' ') AS customer_state,
         row_number() OVER (PARTITION BY customer_id ORDER BY
           customer_unique_id ASC NULLS LAST, customer_zip_code_prefix ASC NULLS LAST,
           trim(customer_city, ' ') ASC NULLS LAST, trim(customer_state, ' ') ASC NULLS LAST) AS rn
  FROM shop_customers) WHERE rn = 1
"""

SELLER_DIMENSION = """
SELECT * EXCLUDE (rn) FROM (
  SELECT seller_id, seller_zip_code_prefix,
         trim(seller_city, ' ') AS seller_city, trim(seller_state, ' ') AS seller_state,
         row_number() OVER (PARTITION BY seller_id ORDER BY
           seller_zip_code_prefix ASC NULLS LAST, trim(seller_city, ' ') ASC NULLS LAST,
           trim(seller_state, ' ') ASC NULLS LAST) AS rn
  FROM shop_sellers) WHERE rn = 1
"""

PRODUCT_DIMENSION = """
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
      product_category_name ASC NULLS LAST, product_name_lenght ASC NULLS LAST,
      product_description_lenght ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
      product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
      product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS rn
    FROM shop_products) WHERE rn = 1)
SELECT p.product_id, t.product_category_name_english AS product_category,
       p.product_name_lenght AS product_name_length, p.product_description_lenght AS product_description_length,
       p.product_photos_qty, p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

MONTHLY_SALES_SUMMARY = "WITH " + ALL_YEAR_FACTS + """
SELECT order_year, order_month, count(*) AS orders, CAST(coalesce(sum(item_count), 0) AS BIGINT) AS items,
       CAST(sum(total_price) AS DECIMAL(30,2)) AS revenue, CAST(sum(total_freight_value) AS DECIMAL(30,2)) AS freight,
       CAST(sum(total_payment_value) AS DECIMAL(30,2)) AS payments, avg(review_score) AS avg_review
FROM sales GROUP BY order_year, order_month
"""

ORDER_STATUS_BY_MONTH = "WITH " + SURVIVING_ORDERS + """
SELECT order_year, order_month, order_status, count(*) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY order_year, order_month) AS share
FROM dated_orders GROUP BY order_year, order_month, order_status
"""

PAYMENT_TYPE_MIX_BY_MONTH = "WITH " + ALL_YEAR_FACTS + """
SELECT order_year, order_month, payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS value,
       CAST(sum(payment_value) AS DOUBLE) / NULLIF(CAST(sum(sum(payment_value)) OVER (PARTITION BY order_year, order_month) AS DOUBLE), 0) AS share
FROM payments GROUP BY order_year, order_month, payment_type
"""

TOP_SELLERS_PER_YEAR = "WITH " + ALL_YEAR_FACTS + """,
per AS (SELECT order_year, seller_id, sum(price) AS revenue, count(DISTINCT order_id) AS orders
        FROM items GROUP BY order_year, seller_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_year ORDER BY revenue DESC, seller_id ASC) AS rank,
                  CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY order_year) AS DOUBLE) AS share
           FROM per)
SELECT order_year, CAST(rank AS INTEGER) AS rank, seller_id, CAST(revenue AS DECIMAL(20,2)) AS revenue, orders, share
FROM ranked WHERE rank <= 10
"""

ORPHAN_CHILD_ROWS = """
SELECT 'order_items' AS table_name, order_id, count(*) AS rows FROM order_items
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
UNION ALL
SELECT 'order_payments', order_id, count(*) FROM order_payments
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
UNION ALL
SELECT 'order_reviews', order_id, count(*) FROM order_reviews
WHERE order_id NOT IN (SELECT order_id FROM shop_orders) GROUP BY order_id
"""

ORDERS_WITHOUT_CHILDREN = "WITH " + SURVIVING_ORDERS + """
SELECT order_id, order_status, order_purchase_timestamp,
  order_id IN (SELECT order_id FROM order_items) AS has_items,
  order_id IN (SELECT order_id FROM order_payments) AS has_payments,
  order_id IN (SELECT order_id FROM order_reviews) AS has_review
FROM surviving_orders
WHERE NOT (order_id IN (SELECT order_id FROM order_items)
       AND order_id IN (SELECT order_id FROM order_payments)
       AND order_id IN (SELECT order_id FROM order_reviews))
"""

PAYMENT_RECONCILIATION = "WITH " + SURVIVING_ORDERS + """,
i AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS items_total FROM order_items GROUP BY order_id),
p AS (SELECT order_id, sum(payment_value) AS paid_total FROM order_payments GROUP BY order_id)
SELECT o.order_id, CAST(items_total AS DECIMAL(20,2)) AS items_total, CAST(paid_total AS DECIMAL(20,2)) AS paid_total,
       CAST(paid_total - items_total AS DECIMAL(20,2)) AS difference
FROM surviving_orders o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id)
WHERE (items_total IS NULL) <> (paid_total IS NULL) OR items_total <> paid_total
"""

UNTRANSLATED_CATEGORIES = """
WITH pc AS (SELECT product_category_name, count(DISTINCT product_id) AS products FROM shop_products
            WHERE product_category_name IS NOT NULL GROUP BY 1),
     tc AS (SELECT product_category_name, count(*) AS entries FROM category_translation GROUP BY 1)
SELECT pc.product_category_name, 'missing' AS issue, pc.products, CAST(0 AS BIGINT) AS entries
FROM pc WHERE pc.product_category_name NOT IN (SELECT product_category_name FROM tc)
UNION ALL
SELECT tc.product_category_name, 'repeated', coalesce(pc.products, 0), tc.entries
FROM tc LEFT JOIN pc USING (product_category_name) WHERE tc.entries >= 2
"""

CATEGORIZED_ITEMS = ALL_YEAR_FACTS + """,
product_category AS (
  SELECT p.product_id, t.category FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
        product_category_name ASC NULLS LAST, product_name_lenght ASC NULLS LAST,
        product_description_lenght ASC NULLS LAST, product_photos_qty ASC NULLS LAST,
        product_weight_g ASC NULLS LAST, product_length_cm ASC NULLS LAST,
        product_height_cm ASC NULLS LAST, product_width_cm ASC NULLS LAST) AS rn
      FROM shop_products) WHERE rn = 1) p
  LEFT JOIN (SELECT product_category_name, min(product_category_name_english) AS category
             FROM category_translation GROUP BY 1) t USING (product_category_name)
),
categorized AS (SELECT items.*, pc.category FROM items LEFT JOIN product_category pc USING (product_id))"""

REVENUE_BY_CATEGORY_MONTH = "WITH " + CATEGORIZED_ITEMS + """
SELECT order_year, order_month, category, count(*) AS items, count(DISTINCT order_id) AS orders,
       CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight
FROM categorized GROUP BY order_year, order_month, category
"""

PRICE_PERCENTILES_BY_CATEGORY = "WITH " + CATEGORIZED_ITEMS + """
SELECT category, count(*) AS items,
  quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50,
  quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75, quantile_cont(CAST(price AS DOUBLE), 0.9) AS p90
FROM categorized GROUP BY category
"""

CATEGORY_YEAR_PIVOT = "WITH " + CATEGORIZED_ITEMS + """
SELECT category,
  CAST(sum(price) FILTER (WHERE order_year = 2016) AS DECIMAL(20,2)) AS revenue_2016,
  CAST(sum(price) FILTER (WHERE order_year = 2017) AS DECIMAL(20,2)) AS revenue_2017,
  CAST(sum(price) FILTER (WHERE order_year = 2018) AS DECIMAL(20,2)) AS revenue_2018,
  CAST(sum(price) AS DECIMAL(20,2)) AS total
FROM categorized GROUP BY category
"""

REPEAT_CUSTOMERS = "WITH " + SURVIVING_ORDERS + ", customers AS (" + CUSTOMER_DIMENSION + """)
SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS orders, count(DISTINCT o.customer_id) AS customer_ids,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase,
       CAST(date_diff('day', CAST(min(o.order_purchase_timestamp) AS DATE), CAST(max(o.order_purchase_timestamp) AS DATE)) AS INTEGER) AS days_between
FROM dated_orders o JOIN customers c USING (customer_id)
GROUP BY c.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2
"""

CUSTOMER_GEO_ENRICHMENT = "WITH customers AS (" + CUSTOMER_DIMENSION + """),
z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude,
             count(*) AS points FROM geolocation GROUP BY 1)
SELECT c.customer_id, c.customer_zip_code_prefix, c.customer_state, z.latitude, z.longitude,
       coalesce(z.points, 0) AS geo_points
FROM customers c LEFT JOIN z ON c.customer_zip_code_prefix = z.zip
"""

DELIVERY_DELAY_BY_STATE = "WITH " + SURVIVING_ORDERS + ", customers AS (" + CUSTOMER_DIMENSION + r"""),
d AS (SELECT o.*, upper(regexp_replace(c.customer_state, '^\s+|\s+$', '', 'g')) AS state
      FROM surviving_orders o LEFT JOIN customers c USING (customer_id)
      WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
        AND o.order_delivered_customer_date IS NOT NULL)
SELECT state, count(*) AS orders,
  avg(date_diff('microsecond', order_purchase_timestamp, order_delivered_customer_date) / 86400000000.0) AS avg_delivery_days,
  avg(date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) / 86400000000.0) AS avg_delay_days,
  avg(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1.0 ELSE 0.0 END) AS late_share
FROM d GROUP BY state
"""

CUMULATIVE_REVENUE_BY_DAY = "WITH " + ALL_YEAR_FACTS + """,
daily AS (SELECT order_date, count(*) AS orders, sum(coalesce(total_price, 0)) AS day_revenue FROM sales GROUP BY 1)
SELECT order_date, orders, CAST(day_revenue AS DECIMAL(30,2)) AS day_revenue,
  CAST(sum(day_revenue) OVER (PARTITION BY year(order_date) ORDER BY order_date
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_revenue
FROM daily
"""

BASKET_SIZE_DISTRIBUTION = "WITH " + ALL_YEAR_FACTS + """
SELECT item_count, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share,
       avg(CAST(total_price AS DOUBLE)) AS avg_total_price
FROM sales GROUP BY item_count
"""

SELLER_MONTHLY_PERFORMANCE = "WITH " + ALL_YEAR_FACTS + """,
t AS (SELECT seller_id, order_year, order_month, count(DISTINCT order_id) AS orders, count(*) AS items,
             CAST(sum(price) AS DECIMAL(20,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight
      FROM items GROUP BY 1, 2, 3),
r AS (SELECT so.seller_id, so.order_year, so.order_month, avg(s.review_score) AS avg_review
      FROM (SELECT DISTINCT seller_id, order_year, order_month, order_id FROM items) so
      LEFT JOIN sales s USING (order_id) GROUP BY 1, 2, 3)
SELECT t.*, r.avg_review FROM t JOIN r USING (seller_id, order_year, order_month)
"""

REVIEW_SCORE_BY_DELAY_BUCKET = "WITH " + ALL_YEAR_FACTS + """
SELECT CAST(greatest(-20, least(20, floor(date_diff('microsecond', o.order_estimated_delivery_date,
         o.order_delivered_customer_date) / 86400000000.0))) AS INTEGER) AS bucket,
       count(*) AS orders, avg(s.review_score) AS avg_review,
       avg(CASE WHEN s.review_score < 3 THEN 1.0 ELSE 0.0 END) AS low_share
FROM sales s JOIN surviving_orders o USING (order_id)
WHERE s.review_score IS NOT NULL AND o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""

SALES_FACT_ALL_YEARS = "WITH " + ALL_YEAR_FACTS + "\nSELECT * FROM sales"

ORDER_ITEM_TOTALS = """
SELECT order_id, sum(price) AS total_price, sum(freight_value) AS total_freight_value, count(*) AS item_count
FROM order_items GROUP BY order_id
"""

ORDER_PAYMENT_TOTALS = """
SELECT order_id, sum(payment_value) AS total_payment_value, count(*) AS payment_method_count
FROM order_payments GROUP BY order_id
"""

ORDER_REVIEW_AVERAGE = "WITH " + PARSED_REVIEWS + """
SELECT order_id, avg(review_score) AS review_score FROM parsed_reviews GROUP BY order_id
"""

RAW_GEO_CENTROIDS = """
SELECT geolocation_zip_code_prefix, geolocation_city, geolocation_state,
       avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude
FROM geolocation GROUP BY 1, 2, 3
"""

PRODUCT_CATEGORY_LOOKUP = """
SELECT p.product_id, p.product_category_name, t.product_category_name_english AS product_category
FROM shop_products p LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
"""

ITEMS_WITH_ORDER_PERIOD = "WITH " + ALL_YEAR_FACTS + "\nSELECT * FROM items"

ORDERS_IN_PURCHASE_YEAR_2017 = "SELECT * FROM shop_orders WHERE year(order_purchase_timestamp) = 2017"

ORDERS_OF_2017 = "WITH " + SURVIVING_ORDERS + "\nSELECT * FROM dated_orders WHERE order_year = 2017"

TRIMMED_CUSTOMER_TEXT = """
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       trim(customer_city, ' ') AS customer_city, trim(customer_state, ' ') AS customer_state
FROM shop_customers
"""

ORDER_PERIOD_COLUMNS = """
SELECT order_id, CAST(order_purchase_timestamp AS DATE) AS order_date,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS order_month
FROM shop_orders
"""


QUARANTINE_BAD_REVIEWS = r"""
WITH c AS (
  SELECT *,
    review_score IS NOT NULL AND NOT regexp_full_match(regexp_replace(review_score, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') AS bad_score,
    review_creation_date IS NOT NULL AND (NOT regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
      OR try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') IS NULL) AS bad_creation,
    review_answer_timestamp IS NOT NULL AND (NOT regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]')
      OR try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') IS NULL) AS bad_answer
  FROM order_reviews)
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date,
       review_answer_timestamp,
       concat_ws(',', CASE WHEN bad_score THEN 'review_score' END, CASE WHEN bad_creation THEN 'review_creation_date' END,
                 CASE WHEN bad_answer THEN 'review_answer_timestamp' END) AS reason
FROM c WHERE bad_score OR bad_creation OR bad_answer
"""

SHARED_REVIEW_IDS = "WITH " + SURVIVING_ORDERS + """,
per AS (SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS rows FROM order_reviews GROUP BY 1
        HAVING count(DISTINCT order_id) >= 2)
SELECT per.review_id, per.orders, per.rows,
  (SELECT count(DISTINCT d.order_year) FROM (SELECT DISTINCT review_id, order_id FROM order_reviews) r
   JOIN dated_orders d USING (order_id) WHERE r.review_id = per.review_id) AS years
FROM per
"""

APPROVAL_LAG_BY_PAYMENT_TYPE = "WITH " + SURVIVING_ORDERS + """
SELECT p.payment_type, count(*) AS orders,
  avg(date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) / 3600000000.0) AS avg_lag_hours,
  max(date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) / 3600000000.0) AS max_lag_hours
FROM surviving_orders o JOIN (SELECT DISTINCT order_id, payment_type FROM order_payments) p USING (order_id)
WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_approved_at IS NOT NULL
GROUP BY p.payment_type
"""

REVIEW_RESPONSE_TIME = "WITH " + PARSED_REVIEWS + """,
r AS (SELECT DISTINCT review_id, order_id, review_score, review_creation_date, review_answer_timestamp FROM parsed_reviews
      WHERE review_creation_date IS NOT NULL AND review_answer_timestamp IS NOT NULL)
SELECT CAST(year(review_creation_date) AS INTEGER) AS creation_year, CAST(month(review_creation_date) AS INTEGER) AS creation_month,
  count(*) AS reviews,
  avg(date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0) AS avg_response_hours,
  avg(CASE WHEN date_diff('microsecond', review_creation_date, review_answer_timestamp) / 3600000000.0 <= 24 THEN 1.0 ELSE 0.0 END)
    AS answered_within_day
FROM r GROUP BY 1, 2
"""

PRODUCT_REVIEW_SUMMARY = "WITH " + ALL_YEAR_FACTS + """,
po AS (SELECT DISTINCT product_id, order_id FROM items)
SELECT po.product_id, count(*) AS orders, count(s.review_score) AS reviewed, avg(s.review_score) AS avg_review,
  avg(CASE WHEN s.review_score IS NULL THEN NULL WHEN s.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS low_share
FROM po LEFT JOIN sales s USING (order_id) GROUP BY po.product_id
"""

DELIVERY_ESTIMATE_ACCURACY = "WITH " + SURVIVING_ORDERS + """,
d AS (SELECT *, order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AS delivered FROM dated_orders)
SELECT order_year, order_month, count(*) FILTER (WHERE delivered) AS orders,
  avg(CASE WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 1.0 ELSE 0.0 END) FILTER (WHERE delivered) AS on_time_share,
  avg(date_diff('microsecond', order_delivered_customer_date, order_estimated_delivery_date) / 86400000000.0) FILTER (WHERE delivered) AS avg_margin_days,
  count(*) FILTER (WHERE NOT delivered) AS undelivered
FROM d GROUP BY 1, 2
"""

REVENUE_BY_CUSTOMER_STATE = "WITH " + ALL_YEAR_FACTS + ", customers AS (" + CUSTOMER_DIMENSION + r""")
SELECT s.order_year, upper(regexp_replace(c.customer_state, '^\s+|\s+$', '', 'g')) AS state, count(*) AS orders,
  count(DISTINCT c.customer_unique_id) AS buyers, CAST(sum(s.total_price) AS DECIMAL(30,2)) AS revenue,
  CAST(sum(s.total_payment_value) AS DECIMAL(30,2)) AS payments
FROM sales s LEFT JOIN customers c USING (customer_id) GROUP BY 1, 2
"""

YEAR_OVER_YEAR_CATEGORY_GROWTH = "WITH " + CATEGORIZED_ITEMS + """,
rev AS (SELECT category, order_year, sum(price) AS revenue FROM categorized GROUP BY 1, 2)
SELECT a.category, a.order_year, CAST(a.revenue AS DECIMAL(20,2)) AS revenue, CAST(b.revenue AS DECIMAL(20,2)) AS prev_revenue,
  CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM rev a LEFT JOIN rev b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
"""

INSTALLMENTS_BY_PAYMENT_TYPE = "WITH " + ALL_YEAR_FACTS + """
SELECT payment_type, payment_installments, count(*) AS payments, CAST(sum(payment_value) AS DECIMAL(20,2)) AS value,
  avg(CAST(payment_value AS DOUBLE)) AS avg_value,
  CAST(sum(payment_value) AS DOUBLE) / NULLIF(CAST(sum(sum(payment_value)) OVER (PARTITION BY payment_type) AS DOUBLE), 0) AS value_share
FROM payments GROUP BY 1, 2
"""

FREIGHT_SHARE_BY_CATEGORY = "WITH " + CATEGORIZED_ITEMS + """
SELECT category, count(*) AS items, CAST(sum(price) AS DECIMAL(20,2)) AS revenue,
  CAST(sum(freight_value) AS DECIMAL(20,2)) AS freight,
  CAST(coalesce(sum(freight_value), 0) AS DOUBLE) / NULLIF(CAST(sum(price) + coalesce(sum(freight_value), 0) AS DOUBLE), 0) AS freight_share
FROM categorized GROUP BY category
"""

LATE_DELIVERY_RATE_BY_SELLER = "WITH " + SURVIVING_ORDERS + """,
d AS (SELECT order_id, order_delivered_customer_date > order_estimated_delivery_date AS late FROM surviving_orders
      WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL)
SELECT l.seller_id, count(*) AS delivered_orders, count(*) FILTER (WHERE d.late) AS late_orders,
  count(*) FILTER (WHERE d.late) / count(*) AS late_rate
FROM (SELECT DISTINCT seller_id, order_id FROM order_items) l JOIN d USING (order_id) GROUP BY l.seller_id
"""

TOP_PRODUCTS_PER_CATEGORY = "WITH " + CATEGORIZED_ITEMS + """,
per AS (SELECT category, product_id, count(*) AS units, sum(price) AS revenue FROM categorized GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY units DESC, revenue DESC, product_id ASC) AS rank FROM per)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, units, CAST(revenue AS DECIMAL(20,2)) AS revenue
FROM ranked WHERE rank <= 5
"""

SELLER_RANK_MONTH_OVER_MONTH = "WITH " + ALL_YEAR_FACTS + """,
m AS (SELECT seller_id, order_year, order_month, sum(price) AS revenue, order_year * 12 + order_month - 1 AS period
      FROM items GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY order_year, order_month ORDER BY revenue DESC) AS INTEGER) AS rank FROM m)
SELECT a.seller_id, a.order_year, a.order_month, CAST(a.revenue AS DECIMAL(20,2)) AS revenue, a.rank, b.rank AS prev_rank,
  b.rank - a.rank AS rank_change
FROM r a LEFT JOIN r b ON a.seller_id = b.seller_id AND b.period = a.period - 1
"""

MONTHLY_COHORT_RETENTION = "WITH " + SURVIVING_ORDERS + ", customers AS (" + CUSTOMER_DIMENSION + """),
active AS (SELECT DISTINCT c.customer_unique_id, o.order_year * 12 + o.order_month - 1 AS period
           FROM dated_orders o JOIN customers c USING (customer_id)),
cohort AS (SELECT customer_unique_id, min(period) AS cohort FROM active GROUP BY 1),
cells AS (SELECT cohort, period - cohort AS months_after, count(*) AS active FROM active JOIN cohort USING (customer_unique_id)
          GROUP BY 1, 2)
SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year, CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(c.months_after AS INTEGER) AS months_after, s.active AS cohort_size, c.active, c.active / s.active AS retention
FROM cells c JOIN cells s ON s.cohort = c.cohort AND s.months_after = 0
"""

CUSTOMER_RFM = "WITH " + ALL_YEAR_FACTS + ", customers AS (" + CUSTOMER_DIMENSION + """)
SELECT c.customer_unique_id, CAST(date_diff('day', max(s.order_date), DATE '2019-01-01') AS INTEGER) AS recency_days,
  count(*) AS frequency, CAST(sum(s.total_payment_value) AS DECIMAL(30,2)) AS monetary, avg(s.review_score) AS avg_review
FROM sales s JOIN customers c USING (customer_id) GROUP BY 1
"""

INTERSTATE_FLOW_MATRIX = "WITH " + ALL_YEAR_FACTS + ", customers AS (" + CUSTOMER_DIMENSION + "), sellers AS (" + SELLER_DIMENSION + r""")
SELECT upper(regexp_replace(se.seller_state, '^\s+|\s+$', '', 'g')) AS seller_state,
  upper(regexp_replace(c.customer_state, '^\s+|\s+$', '', 'g')) AS customer_state,
  count(*) AS items, count(DISTINCT i.order_id) AS orders, CAST(sum(i.price) AS DECIMAL(20,2)) AS revenue
FROM items i LEFT JOIN sellers se USING (seller_id) LEFT JOIN dated_orders o USING (order_id)
LEFT JOIN customers c ON c.customer_id = o.customer_id
GROUP BY 1, 2
"""

SELLER_CUSTOMER_DISTANCE = "WITH " + ALL_YEAR_FACTS + ", customers AS (" + CUSTOMER_DIMENSION + "), sellers AS (" + SELLER_DIMENSION + """),
z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1),
x AS (
  SELECT i.freight_value,
    CASE WHEN o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
         THEN date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0 END AS days,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(zc.lat - zs.lat) / 2), 2)
      + cos(radians(zs.lat)) * cos(radians(zc.lat)) * pow(sin(radians(zc.lng - zs.lng) / 2), 2)))) AS km
  FROM items i JOIN dated_orders o USING (order_id)
  LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN z zc ON zc.zip = c.customer_zip_code_prefix
  LEFT JOIN sellers se ON se.seller_id = i.seller_id LEFT JOIN z zs ON zs.zip = se.seller_zip_code_prefix)
SELECT CAST(100 * floor(km / 100) AS INTEGER) AS band_km, count(*) AS items, avg(CAST(freight_value AS DOUBLE)) AS avg_freight,
  avg(days) AS avg_delivery_days
FROM x GROUP BY 1
"""

SELLER_DELIVERY_LEGS = "WITH " + ALL_YEAR_FACTS + """,
l AS (SELECT DISTINCT seller_id, order_id, order_year, order_month FROM items),
g AS (SELECT order_id,
        date_diff('microsecond', order_purchase_timestamp, order_approved_at) / 3600000000.0 AS approval,
        date_diff('microsecond', order_approved_at, order_delivered_carrier_date) / 3600000000.0 AS handoff,
        date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date) / 3600000000.0 AS transit
      FROM dated_orders)
SELECT seller_id, order_year, order_month, count(*) AS orders, avg(approval) AS avg_approval_hours,
  avg(handoff) AS avg_handoff_hours, avg(transit) AS avg_transit_hours, count(transit) AS delivered_orders
FROM l JOIN g USING (order_id) GROUP BY 1, 2, 3
"""

CUSTOMER_LIFETIME_VALUE_BY_COHORT = "WITH " + ALL_YEAR_FACTS + ", customers AS (" + CUSTOMER_DIMENSION + """),
s AS (SELECT c.customer_unique_id, s.order_year * 12 + s.order_month - 1 AS period,
             coalesce(s.total_payment_value, 0) AS value
      FROM sales s JOIN customers c USING (customer_id)),
cohort AS (SELECT customer_unique_id, min(period) AS cohort FROM s GROUP BY 1),
monthly AS (SELECT cohort, period - cohort AS months_after, sum(value) AS value FROM s JOIN cohort USING (customer_unique_id)
            GROUP BY 1, 2),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohort GROUP BY 1),
r AS (SELECT *, sum(value) OVER (PARTITION BY cohort ORDER BY months_after ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cv
      FROM monthly)
SELECT CAST(r.cohort // 12 AS INTEGER) AS cohort_year, CAST(r.cohort % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(r.months_after AS INTEGER) AS months_after, sizes.cohort_size, CAST(r.cv AS DECIMAL(30,2)) AS cumulative_value,
  CAST(r.cv AS DOUBLE) / sizes.cohort_size AS value_per_person
FROM r JOIN sizes USING (cohort)
"""


def _rule_counts(table: str, key: str, orphans: bool, review_rules: bool) -> str:
    total = f"(SELECT count(*) FROM {table})"
    parts = [
        f"SELECT '{table}' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE {key} IS NULL) AS rows, "
        f"{total} AS table_rows FROM {table}",
        f"SELECT '{table}', 'repeated_row', {total} - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})), {total}",
        f"SELECT '{table}', 'repeated_key', coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table} "
        f"GROUP BY {key} HAVING count(*) > 1)), 0), {total}",
    ]
    if orphans:
        parts.append(f"SELECT '{table}', 'orphan', count(*), {total} FROM {table} t WHERE NOT EXISTS "
                     f"(SELECT 1 FROM shop_orders o WHERE o.order_id = t.order_id)")
    if review_rules:
        stamp = "'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]'"
        bad_date = lambda c: (f"{c} IS NOT NULL AND (NOT regexp_full_match({c}, {stamp}) "
                              f"OR try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NULL)")
        parts += [
            f"SELECT '{table}', 'bad_score', count(*) FILTER (WHERE review_score IS NOT NULL AND NOT "
            f"regexp_full_match(regexp_replace(review_score, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')), {total} FROM {table}",
            f"SELECT '{table}', 'bad_creation_date', count(*) FILTER (WHERE {bad_date('review_creation_date')}), "
            f"{total} FROM {table}",
            f"SELECT '{table}', 'bad_answer_timestamp', count(*) FILTER (WHERE {bad_date('review_answer_timestamp')}), "
            f"{total} FROM {table}",
        ]
    return "\nUNION ALL\n".join(parts)


# Rule counts of every snapshot; the key is each table's first column.
VALIDATE_RAW_SNAPSHOTS = "\nUNION ALL\n".join([
    _rule_counts("shop_orders", "order_id", False, False),
    _rule_counts("order_items", "order_id", True, False),
    _rule_counts("order_payments", "order_id", True, False),
    _rule_counts("order_reviews", "review_id", True, True),
    _rule_counts("shop_customers", "customer_id", False, False),
    _rule_counts("shop_sellers", "seller_id", False, False),
    _rule_counts("shop_products", "product_id", False, False),
    _rule_counts("category_translation", "product_category_name", False, False),
    _rule_counts("geolocation", "geolocation_zip_code_prefix", False, False),
])

SELLER_SETTLEMENT = "WITH " + ALL_YEAR_FACTS + """,
per_order AS (
  SELECT order_id, seller_id, order_year, order_month, count(*) AS n,
         CAST(sum(price + coalesce(freight_value, 0)) * 100 AS HUGEINT) AS value
  FROM items GROUP BY ALL),
weighted AS (
  SELECT p.*, CASE WHEN sum(value) OVER o = 0 THEN n ELSE value END AS weight,
         CAST(coalesce(s.total_payment_value, 0) * 100 AS HUGEINT) AS paid
  FROM per_order p JOIN sales s USING (order_id) WINDOW o AS (PARTITION BY order_id)),
cut AS (
  SELECT *, paid * weight // CAST(sum(weight) OVER o AS HUGEINT) AS share, paid * weight % CAST(sum(weight) OVER o AS HUGEINT) AS dropped
  FROM weighted WINDOW o AS (PARTITION BY order_id)),
shares AS (
  SELECT *, share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY dropped DESC, seller_id)
                            <= paid - sum(share) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS due
  FROM cut)
SELECT seller_id, order_year, order_month, count(*) AS orders, CAST(CAST(sum(value) AS DECIMAL(30,2)) / 100 AS DECIMAL(20,2)) AS item_value,
       CAST(CAST(sum(due) AS DECIMAL(30,2)) / 100 AS DECIMAL(20,2)) AS paid
FROM shares GROUP BY ALL
"""

# Every part of every payment as a row of its own.
INSTALMENT_CASH_FLOW = "WITH " + ALL_YEAR_FACTS + """,
bought AS (
  SELECT order_year * 12 + order_month - 1 AS bought, greatest(payment_installments, 1) AS n,
         CAST(payment_value * 100 AS BIGINT) AS cents FROM payments),
parts AS (
  SELECT bought, bought + k AS due, CASE WHEN k = 0 THEN cents - (n - 1) * (cents // n) ELSE cents // n END AS cents
  FROM (SELECT *, unnest(range(n)) AS k FROM bought)),
months AS (SELECT unnest(range(min(due), max(due) + 1)) AS month FROM parts)
SELECT CAST(month // 12 AS INTEGER) AS due_year, CAST(month % 12 + 1 AS INTEGER) AS due_month, count(*) FILTER (WHERE due = month) AS parts,
  CAST(CAST(coalesce(sum(cents) FILTER (WHERE due = month), 0) AS DECIMAL(30,2)) / 100 AS DECIMAL(20,2)) AS due,
  CAST(CAST(coalesce(sum(cents) FILTER (WHERE due > month AND bought <= month), 0) AS DECIMAL(30,2)) / 100 AS DECIMAL(20,2)) AS outstanding
FROM months, parts GROUP BY month
"""

# Every order on every day that it is open.
ORDER_BACKLOG_BY_DAY = "WITH " + SURVIVING_ORDERS + """,
days AS (SELECT CAST(unnest(range(DATE '2016-01-01', DATE '2019-01-01', INTERVAL 1 DAY)) AS DATE) AS day),
open_orders AS (
  SELECT day, coalesce(order_delivered_carrier_date < day + 1, false) AS shipped, coalesce(order_approved_at < day + 1, false) AS approved,
         coalesce(order_estimated_delivery_date < day + 1, false) AS late
  FROM days JOIN dated_orders ON order_purchase_timestamp < day + 1
   AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= day + 1)
  WHERE order_status NOT IN ('canceled', 'unavailable')
    AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL))
SELECT day, count(*) FILTER (WHERE NOT shipped AND NOT approved) AS awaiting_approval,
       count(*) FILTER (WHERE NOT shipped AND approved) AS awaiting_carrier,
       count(*) FILTER (WHERE shipped) AS in_transit, count(*) FILTER (WHERE late) AS overdue
FROM days LEFT JOIN open_orders USING (day) GROUP BY day
"""

# Every buyer's place against every seller's place of the category.
NEAREST_SELLER_DISTANCE = "WITH " + CATEGORIZED_ITEMS + ", customers AS (" + CUSTOMER_DIMENSION + "), sellers AS (" + SELLER_DIMENSION + r"""),
z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng FROM geolocation GROUP BY 1),
x AS (
  SELECT i.category, upper(regexp_replace(c.customer_state, '^\s+|\s+$', '', 'g')) AS customer_state,
         zc.zip AS customer_zip, zc.lat, zc.lng, zs.zip AS seller_zip, zs.lat AS s_lat, zs.lng AS s_lng
  FROM categorized i JOIN dated_orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
  JOIN z zc ON zc.zip = c.customer_zip_code_prefix JOIN sellers se ON se.seller_id = i.seller_id
  JOIN z zs ON zs.zip = se.seller_zip_code_prefix WHERE i.category IS NOT NULL),
pairs AS (
  SELECT a.category, customer_zip, seller_zip, 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(a.lat - b.s_lat) / 2), 2)
      + cos(radians(b.s_lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lng - b.s_lng) / 2), 2)))) AS km
  FROM (SELECT DISTINCT category, customer_zip, lat, lng FROM x) a JOIN (SELECT DISTINCT category, seller_zip, s_lat, s_lng FROM x) b
    ON a.category = b.category),
nearest AS (SELECT category, customer_zip, min(km) AS nearest_km FROM pairs GROUP BY ALL)
SELECT category, customer_state, count(*) AS items, avg(km) AS avg_km, avg(nearest_km) AS avg_nearest_km
FROM x JOIN pairs USING (category, customer_zip, seller_zip) JOIN nearest USING (category, customer_zip) GROUP BY ALL
"""

PERSON_ADDRESS_HISTORY = "WITH " + SURVIVING_ORDERS + ", customers AS (" + CUSTOMER_DIMENSION + """),
o AS (
  SELECT c.*, order_id, order_purchase_timestamp AS bought_at, lag(customer_zip_code_prefix) OVER w AS earlier, row_number() OVER w AS nth
  FROM dated_orders JOIN customers c USING (customer_id)
  WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)),
v AS (
  SELECT *, CAST(count(*) FILTER (WHERE nth = 1 OR earlier IS DISTINCT FROM customer_zip_code_prefix)
                 OVER (PARTITION BY customer_unique_id ORDER BY nth) AS INTEGER) AS version FROM o),
p AS (
  SELECT customer_unique_id, version, any_value(customer_zip_code_prefix) AS customer_zip_code_prefix,
         last(customer_city ORDER BY nth) AS customer_city, last(customer_state ORDER BY nth) AS customer_state,
         min(bought_at) AS valid_from, count(*) AS orders FROM v GROUP BY ALL)
SELECT customer_unique_id, version, customer_zip_code_prefix, customer_city, customer_state, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY version) AS valid_to, orders
FROM p
"""

# Raw rows by what a load of 2016 to 2018 does with them, row by row.
RAW_ROW_OUTCOMES = "WITH " + ALL_YEAR_FACTS + """,
kept AS (SELECT order_id, year(order_purchase_timestamp) AS order_year FROM surviving_orders),
raw AS (
  SELECT 'shop_orders' AS table_name, order_id, row_number() OVER (PARTITION BY order_id) AS nth, NULL AS review_id, NULL AS amount FROM shop_orders
  UNION ALL SELECT 'order_items', order_id, 1, NULL, price FROM order_items
  UNION ALL SELECT 'order_payments', order_id, 1, NULL, payment_value FROM order_payments
  UNION ALL SELECT 'order_reviews', order_id, 1, review_id, NULL FROM order_reviews),
fates AS (
  SELECT raw.*, order_year, CASE WHEN nth > 1 THEN 'superseded' WHEN kept.order_id IS NULL THEN 'orphan' WHEN order_year IS NULL THEN 'no_purchase_time'
    WHEN order_year NOT BETWEEN 2016 AND 2018 THEN 'other_year' ELSE 'loaded' END AS fate
  FROM raw LEFT JOIN kept USING (order_id)),
outcomes AS (
  SELECT *, CASE WHEN fate = 'loaded' AND table_name = 'order_reviews'
                  AND row_number() OVER (PARTITION BY table_name, fate, order_year, review_id) > 1 THEN 'superseded' ELSE fate END AS outcome
  FROM fates)
SELECT table_name, CAST(order_year AS INTEGER) AS order_year, outcome, count(*) AS rows, CAST(sum(amount) AS DECIMAL(20,2)) AS amount
FROM outcomes GROUP BY ALL
"""

# Query name -> SQL, for the jobs whose result these statements pin down.
BY_QUERY = {
    "dedupe_orders_snapshot": DEDUPE_ORDERS_SNAPSHOT,
    "sales_fact_all_years": SALES_FACT_ALL_YEARS,
    "conform_fact_sales": SALES_FACT_2017_WAREHOUSE_TYPES,
    "parse_review_fields": PARSED_REVIEW_FIELDS,
    "monthly_sales_summary": MONTHLY_SALES_SUMMARY,
    "order_status_by_month": ORDER_STATUS_BY_MONTH,
    "payment_type_mix_by_month": PAYMENT_TYPE_MIX_BY_MONTH,
    "top_sellers_per_year": TOP_SELLERS_PER_YEAR,
    "orphan_child_rows": ORPHAN_CHILD_ROWS,
    "orders_without_children": ORDERS_WITHOUT_CHILDREN,
    "payment_reconciliation": PAYMENT_RECONCILIATION,
    "untranslated_categories": UNTRANSLATED_CATEGORIES,
    "revenue_by_category_month": REVENUE_BY_CATEGORY_MONTH,
    "price_percentiles_by_category": PRICE_PERCENTILES_BY_CATEGORY,
    "category_year_pivot": CATEGORY_YEAR_PIVOT,
    "repeat_customers": REPEAT_CUSTOMERS,
    "customer_geo_enrichment": CUSTOMER_GEO_ENRICHMENT,
    "delivery_delay_by_state": DELIVERY_DELAY_BY_STATE,
    "cumulative_revenue_by_day": CUMULATIVE_REVENUE_BY_DAY,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION,
    "seller_monthly_performance": SELLER_MONTHLY_PERFORMANCE,
    "review_score_by_delay_bucket": REVIEW_SCORE_BY_DELAY_BUCKET,
    "order_item_totals": ORDER_ITEM_TOTALS,
    "order_payment_totals": ORDER_PAYMENT_TOTALS,
    "order_review_average": ORDER_REVIEW_AVERAGE,
    "raw_geo_centroids": RAW_GEO_CENTROIDS,
    "product_category_lookup": PRODUCT_CATEGORY_LOOKUP,
    "items_with_order_period": ITEMS_WITH_ORDER_PERIOD,
    "orders_in_purchase_year": ORDERS_IN_PURCHASE_YEAR_2017,
    "orders_matching_predicate": ORDERS_OF_2017,
    "trimmed_customer_text": TRIMMED_CUSTOMER_TEXT,
    "order_period_columns": ORDER_PERIOD_COLUMNS,
    "validate_raw_snapshots": VALIDATE_RAW_SNAPSHOTS,
    "quarantine_bad_reviews": QUARANTINE_BAD_REVIEWS,
    "shared_review_ids": SHARED_REVIEW_IDS,
    "approval_lag_by_payment_type": APPROVAL_LAG_BY_PAYMENT_TYPE,
    "review_response_time": REVIEW_RESPONSE_TIME,
    "product_review_summary": PRODUCT_REVIEW_SUMMARY,
    "delivery_estimate_accuracy": DELIVERY_ESTIMATE_ACCURACY,
    "revenue_by_customer_state": REVENUE_BY_CUSTOMER_STATE,
    "year_over_year_category_growth": YEAR_OVER_YEAR_CATEGORY_GROWTH,
    "installments_by_payment_type": INSTALLMENTS_BY_PAYMENT_TYPE,
    "freight_share_by_category": FREIGHT_SHARE_BY_CATEGORY,
    "late_delivery_rate_by_seller": LATE_DELIVERY_RATE_BY_SELLER,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY,
    "seller_rank_month_over_month": SELLER_RANK_MONTH_OVER_MONTH,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION,
    "customer_rfm": CUSTOMER_RFM,
    "interstate_flow_matrix": INTERSTATE_FLOW_MATRIX,
    "seller_customer_distance": SELLER_CUSTOMER_DISTANCE,
    "seller_delivery_legs": SELLER_DELIVERY_LEGS,
    "customer_lifetime_value_by_cohort": CUSTOMER_LIFETIME_VALUE_BY_COHORT,
    "seller_settlement": SELLER_SETTLEMENT,
    "instalment_cash_flow": INSTALMENT_CASH_FLOW,
    "order_backlog_by_day": ORDER_BACKLOG_BY_DAY,
    "nearest_seller_distance": NEAREST_SELLER_DISTANCE,
    "account_for_raw_rows": RAW_ROW_OUTCOMES,
}
