"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant is one SELECT over views named after the raw shop tables
(``product``, ``partner``, ``partner_info``, ``shop_order``, ``order_detail``,
``record_fixes``), with the default as_of of 2025-01-01 00:00:00. The tests
run them on DuckDB and compare the rows with the Spark jobs. The SQL is
written independently of the Spark expressions (for example, proper case
splits and rebuilds words here instead of title-casing), so agreement is
evidence that both state the same rule.
"""

AS_OF = "TIMESTAMP '2025-01-01 00:00:00'"
AS_OF_DATE = "DATE '2025-01-01'"

# Deduplicated inputs.
ORDERS = """o AS (
  SELECT order_id, partner_id, create_date, total, shipping_ward_commune, shipping_province_city, loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS rn FROM shop_order)
  WHERE rn = 1)"""
LINES = "l AS (SELECT DISTINCT * FROM order_detail)"
INFO = "pi AS (SELECT DISTINCT * FROM partner_info)"


def proper(x: str) -> str:
    """Proper case as SQL: organisation prefixes kept, words rebuilt."""
    t = f"trim({x}, ' ')"
    prefixes = ("công ty", "doanh nghiệp", "tập đoàn", "chi nhánh", "trung tâm", "cửa hàng")
    keep = " OR ".join(f"starts_with(lower({t}), '{p}')" for p in prefixes)
    word = (
        "CASE WHEN upper(w) IN ('TNHH','CP','CTY','MTV','VN','TP') THEN upper(w) "
        "ELSE upper(left(w, 1)) || lower(substr(w, 2)) END"
    )
    rebuilt = (
        f"array_to_string(list_transform(list_filter(string_split({t}, ' '), lambda w: w <> ''), "
        f"lambda w: {word}), ' ')"
    )
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {keep} THEN {t} ELSE {rebuilt} END)"


def norm_email(e: str) -> str:
    s = f"lower(replace({e}, ' ', ''))"
    return f"(CASE WHEN regexp_full_match({s}, '[^@]*@[^@.]+\\.[^@]{{2,}}') THEN {s} END)"


def fold(x: str) -> str:
    return f"lower(rtrim({x}, ' '))"


NORTH = ("thành phố hà nội", "thành phố hải phòng", "tỉnh tuyên quang", "tỉnh lào cai", "tỉnh lai châu",
         "tỉnh điện biên", "tỉnh sơn la", "tỉnh lạng sơn", "tỉnh cao bằng", "tỉnh phú thọ", "tỉnh quảng ninh",
         "tỉnh bắc ninh", "tỉnh hưng yên", "tỉnh ninh bình", "tỉnh thái nguyên")
CENTRE = ("thành phố đà nẵng", "tỉnh thừa thiên huế", "tỉnh gia lai", "tỉnh quảng ngãi", "tỉnh quảng trị",
          "tỉnh nghệ an", "tỉnh khánh hòa", "tỉnh bình định", "tỉnh thanh hóa", "tỉnh hà tĩnh", "tỉnh đắk lắk",
          "tỉnh lâm đồng")
SOUTH = ("thành phố hồ chí minh", "thành phố cần thơ", "tỉnh đồng nai", "tỉnh tây ninh", "tỉnh vĩnh long",
         "tỉnh đồng tháp", "tỉnh cà mau", "tỉnh an giang")


def region(p: str) -> str:
    def lst(names):
        return ", ".join(f"'{n}'" for n in names)

    f = fold(p)
    return (
        f"(CASE WHEN {f} IN ({lst(NORTH)}) THEN 'Miền Bắc' WHEN {f} IN ({lst(CENTRE)}) THEN 'Miền Trung' "
        f"WHEN {f} IN ({lst(SOUTH)}) THEN 'Miền Nam' ELSE 'Khác' END)"
    )


# Vietnamese vowels with their five toned forms (grave, hook, tilde, acute, dot below).
TONED_VOWELS = (
    ("a", "àảãáạ"), ("ă", "ằẳẵắặ"), ("â", "ầẩẫấậ"), ("e", "èẻẽéẹ"), ("ê", "ềểễếệ"), ("i", "ìỉĩíị"),
    ("o", "òỏõóọ"), ("ô", "ồổỗốộ"), ("ơ", "ờởỡớợ"), ("u", "ùủũúụ"), ("ư", "ừửữứự"), ("y", "ỳỷỹýỵ"),
)


def tone_fold(x: str) -> str:
    s = f"lower(nfc_normalize({x}))"
    for base, toned in TONED_VOWELS:
        s = f"regexp_replace({s}, '[{toned}]', '{base}', 'g')"
    return s


def customer_type(name: str) -> str:
    k = tone_fold(name)
    words = ("công ty", "cty", "tnhh", "cô phân", "doanh nghiêp", "shop", "may măc", "fashion")
    cond = " OR ".join(f"contains({k}, '{w}')" for w in words)
    return f"(CASE WHEN coalesce({cond}, false) THEN 'B2B' ELSE 'B2C' END)"


def year_diff(b: str) -> str:
    return f"(year({AS_OF_DATE}) - year({b}))"


def exact_age(b: str) -> str:
    yd = year_diff(b)
    return f"({yd} - CASE WHEN date_add({b}, to_years({yd})) > {AS_OF_DATE} THEN 1 ELSE 0 END)"


def outlier(b: str) -> str:
    yd = year_diff(b)
    return f"({b} IS NOT NULL AND ({b} > {AS_OF_DATE} OR {yd} < 12 OR {yd} > 60))"


def age_group(a: str) -> str:
    return (
        f"(CASE WHEN {a} IS NULL THEN 'Unknown' WHEN {a} < 18 THEN '<18' WHEN {a} BETWEEN 18 AND 24 THEN '18-24' "
        f"WHEN {a} BETWEEN 25 AND 34 THEN '25-34' WHEN {a} BETWEEN 35 AND 44 THEN '35-44' "
        f"WHEN {a} BETWEEN 45 AND 54 THEN '45-54' WHEN {a} BETWEEN 55 AND 64 THEN '55-64' ELSE '65+' END)"
    )


def band(v: str) -> str:
    return (
        f"(CASE WHEN {v} < 500000 THEN '<500k' WHEN {v} BETWEEN 500000 AND 1000000 THEN '500k - 1tr' "
        f"WHEN {v} BETWEEN 1000000 AND 5000000 THEN '1tr - 5tr' ELSE '>5tr' END)"
    )


CUSTOMER_CLEAN = f"""cc AS (
  SELECT pi.partner_id, pi.partner_name, p.is_supplier, pi.gender, pi.email, pi.phone_number,
         pi.ward_commune, pi.province_city, {exact_age('pi.birthday')} AS age,
         {age_group(exact_age('pi.birthday'))} AS age_group, {customer_type('pi.partner_name')} AS customer_type
  FROM pi JOIN partner p ON p.partner_id = pi.partner_id
  WHERE p.is_customer = 1 AND p.is_supplier = 0)"""

PREFERRED = f"""pref AS (
  SELECT partner_id, ward, city, used, latest_use FROM (
    SELECT *, row_number() OVER (PARTITION BY partner_id
                                 ORDER BY used DESC, latest_use DESC NULLS LAST, ward, city) AS rn
    FROM (SELECT partner_id, count(*) AS used, max(create_date) AS latest_use,
                 min(shipping_ward_commune) AS ward, min(shipping_province_city) AS city
          FROM o
          WHERE partner_id IS NOT NULL AND shipping_ward_commune IS NOT NULL AND shipping_province_city IS NOT NULL
          GROUP BY partner_id, {fold('shipping_ward_commune')}, {fold('shipping_province_city')}))
  WHERE rn = 1)"""

CLEAN_ORDERS = f"""co AS (
  SELECT order_id, partner_id, create_date, total, {proper('shipping_ward_commune')} AS shipping_ward_commune,
         {proper('shipping_province_city')} AS shipping_province_city, loaded_at FROM o)"""

WINNERS = """w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY target_table, record_id, field_name
                                              ORDER BY fixed_at DESC, fix_id DESC) AS rn FROM record_fixes)
  WHERE rn = 1)"""

STATS = """st AS (
  SELECT partner_id, count(*) AS n, sum(total) AS monetary, count(total) AS priced,
         max(create_date) AS last_purchase_date,
         datediff('day', CAST(max(create_date) AS DATE), DATE '2025-01-01') AS recency_days
  FROM o GROUP BY partner_id)"""


def cut(measure: str, p: str, source: str = "m") -> str:
    """Smallest value with at least a fraction p of the non-NULL values at or below it."""
    return (
        f"(SELECT min(v) FROM (SELECT {measure} AS v, row_number() OVER (ORDER BY {measure}) AS r, "
        f"count(*) OVER () AS n FROM {source} WHERE {measure} IS NOT NULL) WHERE r >= ceil({p} * n))"
    )


def score(measure: str) -> str:
    return "(1 + " + " + ".join(
        f"CASE WHEN {measure} > {cut(measure, p)} THEN 1 ELSE 0 END" for p in ("0.2", "0.4", "0.6", "0.8")
    ) + ")"


TABLE_PROFILE_SQL = """
SELECT * FROM (
  SELECT 'order_detail' AS table_name, (SELECT count(*) FROM order_detail) AS row_count, 4 AS column_count UNION ALL
  SELECT 'partner', (SELECT count(*) FROM partner), 3 UNION ALL
  SELECT 'partner_info', (SELECT count(*) FROM partner_info), 8 UNION ALL
  SELECT 'product', (SELECT count(*) FROM product), 3 UNION ALL
  SELECT 'record_fixes', (SELECT count(*) FROM record_fixes), 6 UNION ALL
  SELECT 'shop_order', (SELECT count(*) FROM shop_order), 7) ORDER BY table_name"""

VALIDATE_RELATIONSHIPS_SQL = """
SELECT 'partner_info.partner_id -> partner' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE partner_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM partner WHERE partner_id IS NOT NULL)) AS orphan_rows
FROM partner_info
UNION ALL
SELECT 'shop_order.partner_id -> partner', count(*), count(*) FILTER (WHERE partner_id IS NULL),
       count(*) FILTER (WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM partner WHERE partner_id IS NOT NULL))
FROM shop_order
UNION ALL
SELECT 'order_detail.order_id -> shop_order', count(*), count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_order WHERE order_id IS NOT NULL))
FROM order_detail
UNION ALL
SELECT 'order_detail.product_id -> product', count(*), count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product WHERE product_id IS NOT NULL))
FROM order_detail"""

DEDUPE_SHOP_ORDERS_SQL = f"WITH {ORDERS} SELECT * FROM o"

DEDUPE_ORDER_DETAILS_SQL = f"WITH {LINES} SELECT * FROM l"

DEDUPE_PARTNER_INFO_SQL = f"WITH {INFO} SELECT * FROM pi"

PARTNER_QUALITY_SUMMARY_SQL = f"""WITH {INFO}
SELECT count(*) AS partners, count(*) FILTER (WHERE birthday IS NULL) AS birthday_null,
       count(*) FILTER (WHERE {outlier('birthday')}) AS birthday_outliers,
       count(*) FILTER (WHERE gender IS NULL) AS gender_null,
       count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN (0, 1)) AS gender_invalid,
       count(*) FILTER (WHERE partner_name IS NOT NULL AND trim(partner_name, ' ') <> {proper('partner_name')}) AS name_audit,
       count(*) FILTER (WHERE email IS NULL) AS email_null,
       count(*) FILTER (WHERE email IS NOT NULL AND trim(email, ' ') IS DISTINCT FROM {norm_email('email')}) AS email_audit,
       count(*) FILTER (WHERE ward_commune IS NULL) AS ward_null,
       count(*) FILTER (WHERE province_city IS NULL) AS province_null
FROM pi"""

BIRTHDAY_OUTLIERS_SQL = f"""WITH {INFO}
SELECT partner_id, birthday, {year_diff('birthday')} AS age_years FROM pi WHERE {outlier('birthday')}"""

PARTNER_AGE_SQL = f"""WITH {INFO}, b AS (SELECT partner_id, CASE WHEN {outlier('birthday')} THEN NULL ELSE birthday END AS birthday FROM pi)
SELECT partner_id, birthday, {exact_age('birthday')} AS age FROM b"""

AVERAGE_AGE_SQL = f"""WITH {INFO}, b AS (SELECT CASE WHEN {outlier('birthday')} THEN NULL ELSE birthday END AS birthday FROM pi)
SELECT avg({exact_age('birthday')}) AS avg_age, CAST(trunc(avg({exact_age('birthday')})) AS INTEGER) AS avg_age_int FROM b"""

IMPUTE_AGE_SQL = f"""WITH {INFO}, b AS (SELECT partner_id, CASE WHEN {outlier('birthday')} THEN NULL ELSE birthday END AS birthday FROM pi),
a AS (SELECT partner_id, birthday, {exact_age('birthday')} AS age FROM b)
SELECT partner_id, birthday, coalesce(age, (SELECT CAST(trunc(avg(age)) AS INTEGER) FROM a)) AS age FROM a"""

GENDER_VIOLATIONS_SQL = f"WITH {INFO} SELECT partner_id, gender FROM pi WHERE gender IS NOT NULL AND gender NOT IN (0, 1)"

GENDER_MODE_SQL = f"""WITH {INFO}
SELECT (SELECT gender FROM pi WHERE gender IN (0, 1) GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1) AS mode_gender"""

IMPUTE_GENDER_SQL = f"""WITH {INFO}, m AS (SELECT gender FROM pi WHERE gender IN (0, 1) GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)
SELECT partner_id, CASE WHEN gender IN (0, 1) THEN gender ELSE (SELECT gender FROM m) END AS gender FROM pi"""

PREFERRED_ADDRESS_SQL = f"WITH {ORDERS}, {PREFERRED} SELECT * FROM pref"

BACKFILL_ADDRESS_SQL = f"""WITH {ORDERS}, {INFO}, {PREFERRED}
SELECT pi.partner_id, coalesce(pi.ward_commune, pref.ward) AS ward_commune, coalesce(pi.province_city, pref.city) AS province_city
FROM pi LEFT JOIN pref ON pref.partner_id = pi.partner_id"""

CLEAN_SHIPPING_ADDRESS_SQL = f"WITH {ORDERS}, {CLEAN_ORDERS} SELECT order_id, shipping_ward_commune, shipping_province_city FROM co"

CANONICAL_WARD_SQL = f"""WITH {ORDERS}, {CLEAN_ORDERS},
k AS (SELECT order_id, shipping_ward_commune AS w,
             trim(replace(replace(replace(lower(shipping_ward_commune), 'phường ', ''), 'xã ', ''), 'thị trấn ', ''), ' ') AS key
      FROM co),
d AS (SELECT key, min(trim(w, ' ')) AS display FROM k
      WHERE starts_with(lower(trim(w, ' ')), 'phường ') OR starts_with(lower(trim(w, ' ')), 'xã ')
         OR starts_with(lower(trim(w, ' ')), 'thị trấn ')
      GROUP BY key)
SELECT order_id, w AS current_ward, coalesce(d.display, w) AS new_ward FROM k LEFT JOIN d USING (key)"""

ORDER_REGION_SQL = f"WITH {ORDERS}, {CLEAN_ORDERS} SELECT order_id, {region('shipping_province_city')} AS region FROM co"

NAME_CASE_AUDIT_SQL = f"""WITH {INFO}
SELECT partner_id, partner_name AS original_name, {proper('partner_name')} AS proper_name FROM pi
WHERE partner_name IS NOT NULL AND trim(partner_name, ' ') <> {proper('partner_name')}"""

CLEAN_NAMES_SQL = f"""WITH {INFO}
SELECT partner_id, CASE WHEN partner_name IS NOT NULL AND trim(partner_name, ' ') <> {proper('partner_name')}
                        THEN {proper('partner_name')} ELSE partner_name END AS partner_name FROM pi"""

CLEAN_WHITESPACE_SQL = f"""WITH {INFO}
SELECT partner_id, trim(replace(replace(partner_name, chr(9), ' '), '  ', ' '), ' ') AS partner_name FROM pi"""

EMAIL_AUDIT_SQL = f"""WITH {INFO}
SELECT partner_id, partner_name, email AS original_email, {norm_email('email')} AS normalized_email FROM pi
WHERE email IS NOT NULL AND trim(email, ' ') IS DISTINCT FROM {norm_email('email')}"""

CLEAN_EMAILS_SQL = f"""WITH {INFO}
SELECT partner_id, CASE WHEN email IS NOT NULL AND trim(email, ' ') IS DISTINCT FROM {norm_email('email')}
                        THEN {norm_email('email')} ELSE email END AS email FROM pi"""

PARTNER_LOOKUP_SQL = f"WITH {INFO} SELECT partner_id, email FROM pi WHERE partner_id = 'P000000009'"

DUPLICATE_PARTNER_CANDIDATES_SQL = f"""WITH {INFO}, e AS (SELECT {norm_email('email')} AS email, partner_id FROM pi)
SELECT email, count(*) AS partners, list_sort(list(partner_id)) AS partner_ids FROM e
WHERE email IS NOT NULL GROUP BY email HAVING count(*) >= 2"""

APPLY_RECORD_FIXES_SQL = f"""WITH {INFO}, {ORDERS}, {WINNERS}
SELECT w.target_table, w.record_id, w.field_name, w.fix_id,
       CASE w.field_name WHEN 'partner_name' THEN pi.partner_name WHEN 'email' THEN pi.email
            WHEN 'phone_number' THEN pi.phone_number WHEN 'ward_commune' THEN pi.ward_commune
            WHEN 'province_city' THEN pi.province_city END AS old_value, w.new_value
FROM w JOIN pi ON pi.partner_id = w.record_id WHERE w.target_table = 'partner_info'
UNION ALL
SELECT w.target_table, w.record_id, w.field_name, w.fix_id,
       CASE w.field_name WHEN 'shipping_ward_commune' THEN o.shipping_ward_commune
            WHEN 'shipping_province_city' THEN o.shipping_province_city END, w.new_value
FROM w JOIN o ON o.order_id = w.record_id WHERE w.target_table = 'shop_order'"""

CLEAN_SHOP_ORDERS_SQL = f"""WITH {ORDERS}, {CLEAN_ORDERS}, {WINNERS},
ws AS (SELECT * FROM w WHERE target_table = 'shop_order')
SELECT co.order_id, co.partner_id, co.create_date, co.total,
       CASE WHEN fw.fix_id IS NOT NULL THEN fw.new_value ELSE co.shipping_ward_commune END AS shipping_ward_commune,
       CASE WHEN fp.fix_id IS NOT NULL THEN fp.new_value ELSE co.shipping_province_city END AS shipping_province_city,
       co.loaded_at
FROM co LEFT JOIN ws fw ON fw.record_id = co.order_id AND fw.field_name = 'shipping_ward_commune'
        LEFT JOIN ws fp ON fp.record_id = co.order_id AND fp.field_name = 'shipping_province_city'"""

CUSTOMER_CLEAN_SQL = f"WITH {INFO}, {CUSTOMER_CLEAN} SELECT * FROM cc"

CUSTOMER_SPENDING_SQL = f"""WITH {ORDERS}
SELECT partner_id, sum(total) AS total_spent, {band('sum(total)')} AS spending_group FROM o GROUP BY partner_id"""

CUSTOMER_ORDER_FREQUENCY_SQL = f"WITH {ORDERS} SELECT partner_id, count(*) AS order_frequency FROM o GROUP BY partner_id"

CUSTOMER_MONETARY_SQL = f"WITH {ORDERS} SELECT partner_id, sum(total) AS monetary FROM o GROUP BY partner_id"

CUSTOMER_RECENCY_SQL = f"""WITH {ORDERS}
SELECT partner_id, max(create_date) AS last_purchase_date,
       datediff('day', CAST(max(create_date) AS DATE), {AS_OF_DATE}) AS recency_days FROM o GROUP BY partner_id"""

CUSTOMER_360_SQL = f"""WITH {INFO}, {ORDERS}, {CUSTOMER_CLEAN}, {STATS}
SELECT cc.partner_id, cc.customer_type, cc.age_group, coalesce(st.n, 0) AS order_frequency, st.monetary AS total_spent,
       CASE WHEN st.n IS NOT NULL THEN {band('st.monetary')} END AS spending_group, st.last_purchase_date, st.recency_days
FROM cc LEFT JOIN st ON st.partner_id = cc.partner_id"""

DORMANT_CUSTOMERS_SQL = f"""WITH {INFO}, {ORDERS}, {CUSTOMER_CLEAN}, {STATS}
SELECT cc.partner_id, st.last_purchase_date, st.recency_days,
       CASE WHEN st.n IS NULL THEN 'never' ELSE 'dormant' END AS status
FROM cc LEFT JOIN st ON st.partner_id = cc.partner_id WHERE st.recency_days IS NULL OR st.recency_days > 180"""

AGE_GROUP_DISTRIBUTION_SQL = f"""WITH {INFO}, {CUSTOMER_CLEAN}
SELECT age_group, customer_type, count(*) AS customers FROM cc GROUP BY ALL"""

AGE_GROUP_SPENDING_SQL = f"""WITH {INFO}, {ORDERS}, {CUSTOMER_CLEAN}, {STATS}
SELECT cc.age_group, count(*) AS customers, count(st.n) AS buyers, coalesce(sum(st.n), 0) AS orders,
       coalesce(sum(st.monetary), 0) AS revenue,
       CASE WHEN count(st.n) > 0 THEN CAST(coalesce(sum(st.monetary), 0) AS DOUBLE) / count(st.n) END AS revenue_per_buyer
FROM cc LEFT JOIN st ON st.partner_id = cc.partner_id GROUP BY cc.age_group"""

CUSTOMER_TYPE_SALES_SQL = f"""WITH {INFO}, {ORDERS}, {CUSTOMER_CLEAN}
SELECT cc.customer_type, count(DISTINCT o.partner_id) AS buyers, count(*) AS orders, sum(o.total) AS revenue,
       CAST(sum(o.total) AS DOUBLE) / nullif(count(o.total), 0) AS avg_order_value
FROM o JOIN cc ON cc.partner_id = o.partner_id GROUP BY cc.customer_type"""

PROVINCE_CUSTOMER_COUNTS_SQL = f"""WITH {INFO}, {ORDERS}, {CUSTOMER_CLEAN}, {PREFERRED},
b AS (SELECT pi.partner_id, coalesce(pi.province_city, pref.city) AS province_city FROM pi LEFT JOIN pref USING (partner_id)),
h AS (SELECT {proper('b.province_city')} AS province FROM cc JOIN b USING (partner_id))
SELECT province, {region('province')} AS region, count(*) AS customers FROM h GROUP BY province"""

TOP_CUSTOMERS_SQL = f"""WITH {ORDERS},
m AS (SELECT partner_id, sum(total) AS monetary FROM o WHERE partner_id IS NOT NULL GROUP BY partner_id HAVING sum(total) IS NOT NULL),
r AS (SELECT row_number() OVER (ORDER BY monetary DESC, partner_id) AS rank, partner_id, monetary,
             CAST(monetary AS DOUBLE) / (SELECT CAST(sum(monetary) AS DOUBLE) FROM m) AS revenue_share FROM m)
SELECT rank, partner_id, monetary, revenue_share, sum(revenue_share) OVER (ORDER BY rank) AS cumulative_share
FROM r WHERE rank <= 100"""

CUSTOMER_CONCENTRATION_SQL = f"""WITH {ORDERS},
m AS (SELECT partner_id, sum(total) AS monetary FROM o WHERE partner_id IS NOT NULL GROUP BY partner_id HAVING sum(total) IS NOT NULL),
c AS (SELECT unnest([0.8, 0.9, 0.99]) AS cut),
t AS (SELECT cut, (SELECT min(v) FROM (SELECT monetary AS v, row_number() OVER (ORDER BY monetary) AS r, count(*) OVER () AS n FROM m)
                   WHERE r >= ceil(CAST(cut AS DECIMAL(4,2)) * n)) AS threshold FROM c)
SELECT CAST(t.cut AS DOUBLE) AS cut, t.threshold, (SELECT count(*) FROM m WHERE monetary >= t.threshold) AS customers,
       coalesce((SELECT sum(monetary) FROM m WHERE monetary >= t.threshold), 0) AS revenue,
       CAST((SELECT sum(monetary) FROM m WHERE monetary >= t.threshold) AS DOUBLE) / (SELECT CAST(sum(monetary) AS DOUBLE) FROM m) AS revenue_share
FROM t"""

RFM_SEGMENTS_SQL = f"""WITH {ORDERS}, {STATS},
m AS (SELECT partner_id, recency_days, n AS frequency, monetary FROM st WHERE partner_id IS NOT NULL),
s AS (SELECT partner_id,
             CASE WHEN recency_days IS NULL THEN 1 ELSE 6 - {score('recency_days')} END AS r_score,
             CASE WHEN frequency IS NULL THEN 1 ELSE {score('frequency')} END AS f_score,
             CASE WHEN monetary IS NULL THEN 1 ELSE {score('monetary')} END AS m_score FROM m)
SELECT partner_id, r_score, f_score, m_score, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_segment FROM s"""

PRODUCT_SALES_SQL = f"""WITH {ORDERS}, {LINES}, {CLEAN_ORDERS}
SELECT l.product_id, p.product_name, co.partner_id, co.shipping_province_city, sum(l.quantity) AS total_quantity, sum(l.total) AS total_revenue
FROM l JOIN co ON co.order_id = l.order_id JOIN product p ON p.product_id = l.product_id GROUP BY ALL"""

SALES_OVERVIEW_SQL = f"""WITH {ORDERS}
SELECT sum(total) AS total_revenue, count(DISTINCT order_id) AS total_orders, count(DISTINCT partner_id) AS customers,
       CAST(sum(total) AS DOUBLE) / nullif(count(total), 0) AS avg_order_value FROM o"""

SALES_TREND_SQL = f"""WITH {ORDERS},
m AS (SELECT CAST(date_trunc('month', create_date) AS DATE) AS period, sum(total) AS revenue, count(*) AS order_count
      FROM o WHERE create_date IS NOT NULL GROUP BY 1)
SELECT period, revenue, order_count,
       CASE WHEN lag(revenue) OVER (ORDER BY period) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(lag(revenue) OVER (ORDER BY period) AS DOUBLE) - 1 END AS growth FROM m"""

BEST_SELLING_PRODUCTS_SQL = f"""WITH {LINES},
t AS (SELECT l.product_id, p.product_name, sum(l.quantity) AS total_quantity, sum(l.total) AS total_revenue
      FROM l JOIN product p ON p.product_id = l.product_id GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total_quantity DESC NULLS LAST, product_id) AS INTEGER) AS rank, * FROM t
ORDER BY rank LIMIT 10"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {LINES},
t AS (SELECT lower(nfc_normalize(trim(p.category, ' '))) AS category, sum(l.quantity) AS total_quantity, sum(l.total) AS total_revenue
      FROM l JOIN product p ON p.product_id = l.product_id GROUP BY 1)
SELECT *, CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) AS revenue_share FROM t"""

PRODUCT_CONSISTENCY_SQL = f"""WITH {ORDERS}, {LINES},
pm AS (SELECT l.product_id, date_trunc('month', o.create_date) AS period, coalesce(sum(l.total), 0) AS revenue
       FROM l JOIN o ON o.order_id = l.order_id JOIN product p ON p.product_id = l.product_id
       WHERE o.create_date IS NOT NULL GROUP BY 1, 2),
mm AS (SELECT *, avg(revenue) OVER (PARTITION BY period) AS mean FROM pm)
SELECT product_id, count(*) AS active_months, count(*) FILTER (WHERE revenue > mean) AS months_above_mean FROM mm GROUP BY 1"""

PRODUCT_MONTHLY_RANK_SQL = f"""WITH {ORDERS}, {LINES},
pm AS (SELECT l.product_id, CAST(date_trunc('month', o.create_date) AS DATE) AS period, coalesce(sum(l.total), 0) AS revenue
       FROM l JOIN o ON o.order_id = l.order_id JOIN product p ON p.product_id = l.product_id
       WHERE o.create_date IS NOT NULL GROUP BY 1, 2)
SELECT period, product_id, revenue, CAST(rank() OVER (PARTITION BY period ORDER BY revenue DESC) AS INTEGER) AS rank,
       count(*) OVER (PARTITION BY period) AS month_products FROM pm"""

REGION_SALES_SQL = f"""WITH {ORDERS}, {CLEAN_ORDERS},
r AS (SELECT {region('shipping_province_city')} AS region, count(*) AS orders, count(DISTINCT partner_id) AS buyers, sum(total) AS revenue
      FROM co GROUP BY 1)
SELECT *, CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) AS revenue_share FROM r"""

REGION_MONTHLY_SALES_SQL = f"""WITH {ORDERS}, {CLEAN_ORDERS}
SELECT {region('shipping_province_city')} AS region, CAST(date_trunc('month', create_date) AS DATE) AS period,
       count(*) AS orders, sum(total) AS revenue FROM co WHERE create_date IS NOT NULL GROUP BY 1, 2"""

CATEGORY_MONTHLY_SALES_SQL = f"""WITH {ORDERS}, {LINES}
SELECT lower(nfc_normalize(trim(p.category, ' '))) AS category, CAST(date_trunc('month', o.create_date) AS DATE) AS period,
       sum(l.quantity) AS total_quantity, sum(l.total) AS total_revenue
FROM l JOIN o ON o.order_id = l.order_id JOIN product p ON p.product_id = l.product_id
WHERE o.create_date IS NOT NULL GROUP BY 1, 2"""

SALES_BY_WEEKDAY_SQL = f"""WITH {ORDERS}
SELECT isodow(create_date) AS weekday, hour(create_date) AS hour, count(*) AS orders, sum(total) AS revenue
FROM o WHERE create_date IS NOT NULL GROUP BY 1, 2"""

TOP_PRODUCTS_PER_REGION_SQL = f"""WITH {ORDERS}, {LINES}, {CLEAN_ORDERS},
t AS (SELECT {region('co.shipping_province_city')} AS region, l.product_id, p.product_name,
             sum(l.quantity) AS total_quantity, sum(l.total) AS total_revenue
      FROM l JOIN co ON co.order_id = l.order_id JOIN product p ON p.product_id = l.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_revenue DESC NULLS LAST, product_id) AS rank FROM t)
SELECT region, CAST(rank AS INTEGER) AS rank, product_id, product_name, total_quantity, total_revenue FROM r WHERE rank <= 5"""

BASKET_SIZE_STATS_SQL = f"""WITH {ORDERS}, {LINES},
po AS (SELECT o.order_id, CAST(date_trunc('month', o.create_date) AS DATE) AS period, count(*) AS lines,
              coalesce(sum(l.quantity), 0) AS items, count(DISTINCT l.product_id) AS products
       FROM l JOIN o ON o.order_id = l.order_id WHERE o.create_date IS NOT NULL GROUP BY 1, 2)
SELECT period, count(*) AS orders, avg(lines) AS avg_lines, avg(items) AS avg_items, avg(products) AS avg_products
FROM po GROUP BY 1"""

ORDER_VALUE_BANDS_SQL = f"""WITH {ORDERS},
b AS (SELECT {band('total')} AS band, count(*) AS orders, sum(total) AS revenue FROM o GROUP BY 1)
SELECT *, CAST(orders AS DOUBLE) / sum(orders) OVER () AS order_share FROM b"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, product_name, category FROM product
WHERE product_id NOT IN (SELECT product_id FROM order_detail WHERE product_id IS NOT NULL)"""

ORDER_LINE_MISMATCH_SQL = f"""WITH {ORDERS}, {LINES},
s AS (SELECT order_id, sum(total) AS st, count(*) AS n FROM l GROUP BY 1)
SELECT o.order_id, o.total, coalesce(s.st, 0) AS line_total, o.total - coalesce(s.st, 0) AS difference, coalesce(s.n, 0) AS line_count
FROM o LEFT JOIN s ON s.order_id = o.order_id
WHERE o.total IS NOT NULL AND o.total - coalesce(s.st, 0) NOT IN (0, 30000)"""

LATE_ARRIVAL_REPORT_SQL = f"""WITH {ORDERS},
c AS (SELECT order_id, count(*) - 1 AS extra FROM shop_order GROUP BY 1),
d AS (SELECT o.*, c.extra, epoch_us(o.loaded_at) - epoch_us(o.create_date) AS us FROM o JOIN c USING (order_id)
      WHERE o.create_date IS NOT NULL)
SELECT CAST(date_trunc('month', create_date) AS DATE) AS period, count(*) AS orders,
       count(*) FILTER (WHERE us / 3.6e9 > 168) AS late_orders, max(us / 3.6e9) AS max_delay_hours, sum(extra) AS resent_rows
FROM d GROUP BY 1"""

MONTHLY_NEW_RETURNING_CUSTOMERS_SQL = f"""WITH {ORDERS},
k AS (SELECT * FROM o WHERE partner_id IS NOT NULL AND create_date IS NOT NULL),
f AS (SELECT partner_id, date_trunc('month', min(create_date)) AS first_month FROM k GROUP BY 1),
pm AS (SELECT k.partner_id, CAST(date_trunc('month', k.create_date) AS DATE) AS period, sum(k.total) AS revenue,
              any_value(f.first_month) AS first_month
       FROM k JOIN f USING (partner_id) GROUP BY 1, 2)
SELECT period, count(*) AS buyers, count(*) FILTER (WHERE period = first_month) AS new_buyers,
       count(*) FILTER (WHERE period <> first_month) AS returning_buyers,
       sum(revenue) FILTER (WHERE period = first_month) AS new_revenue FROM pm GROUP BY 1"""

COHORT_RETENTION_SQL = f"""WITH {ORDERS},
k AS (SELECT * FROM o WHERE partner_id IS NOT NULL AND create_date IS NOT NULL),
f AS (SELECT partner_id, CAST(date_trunc('month', min(create_date)) AS DATE) AS cohort FROM k GROUP BY 1),
pm AS (SELECT DISTINCT k.partner_id, f.cohort, CAST(date_diff('month', f.cohort, CAST(date_trunc('month', k.create_date) AS DATE)) AS INTEGER) AS months_since
       FROM k JOIN f USING (partner_id)),
cs AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT pm.cohort, pm.months_since, count(*) AS buyers, any_value(cs.cohort_size) AS cohort_size,
       CAST(count(*) AS DOUBLE) / any_value(cs.cohort_size) AS retention
FROM pm JOIN cs USING (cohort) GROUP BY 1, 2"""

REPEAT_PURCHASE_RATE_SQL = f"""WITH {ORDERS},
k AS (SELECT * FROM o WHERE partner_id IS NOT NULL),
c AS (SELECT partner_id, count(*) AS n FROM k GROUP BY 1),
r AS (SELECT partner_id, create_date, row_number() OVER (PARTITION BY partner_id ORDER BY create_date) AS rn
      FROM k WHERE create_date IS NOT NULL),
g AS (SELECT partner_id, (epoch_us(max(create_date)) - epoch_us(min(create_date))) / 86400e6 AS days
      FROM r WHERE rn <= 2 GROUP BY 1 HAVING count(*) = 2)
SELECT (SELECT count(*) FROM c) AS buyers, (SELECT count(*) FROM c WHERE n >= 2) AS repeat_buyers,
       (SELECT CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) FROM c) AS repeat_rate,
       (SELECT median(days) FROM g) AS median_days_to_second"""

PRODUCT_RETURNS_SQL = f"""WITH {LINES}
SELECT l.product_id, p.product_name, count(*) AS lines, count(*) FILTER (WHERE l.quantity < 0) AS return_lines,
       coalesce(sum(-l.quantity) FILTER (WHERE l.quantity < 0), 0) AS returned_items,
       coalesce(sum(-l.total) FILTER (WHERE l.quantity < 0), 0) AS refunded,
       CAST(count(*) FILTER (WHERE l.quantity < 0) AS DOUBLE) / count(*) AS return_rate
FROM l JOIN product p ON p.product_id = l.product_id GROUP BY ALL"""

RETURN_RATE_BY_PRODUCT_SQL = f"""WITH {ORDERS}, {LINES}
SELECT l.product_id, p.product_name, CAST(date_trunc('month', o.create_date) AS DATE) AS period, count(*) AS lines,
       count(*) FILTER (WHERE l.quantity < 0) AS return_lines,
       coalesce(sum(-l.quantity) FILTER (WHERE l.quantity < 0), 0) AS returned_items,
       coalesce(sum(-l.total) FILTER (WHERE l.quantity < 0), 0) AS refunded,
       CAST(count(*) FILTER (WHERE l.quantity < 0) AS DOUBLE) / count(*) AS return_rate
FROM l JOIN o ON o.order_id = l.order_id JOIN product p ON p.product_id = l.product_id
WHERE o.create_date IS NOT NULL
GROUP BY ALL"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""WITH {ORDERS}, per AS (
  SELECT partner_id, count(*) AS orders, min(create_date) AS first_purchase_date,
         max(create_date) AS last_purchase_date, CAST(avg(total) AS DOUBLE) AS avg_order_value
  FROM o WHERE partner_id IS NOT NULL AND create_date IS NOT NULL AND create_date <= {AS_OF}
  GROUP BY partner_id)
SELECT partner_id, orders, first_purchase_date, last_purchase_date,
       date_diff('day', CAST(first_purchase_date AS DATE), {AS_OF_DATE}) AS tenure_days, avg_order_value,
       orders / greatest(date_diff('day', CAST(first_purchase_date AS DATE), {AS_OF_DATE}), 90) * 365.0 AS expected_orders,
       orders / greatest(date_diff('day', CAST(first_purchase_date AS DATE), {AS_OF_DATE}), 90) * 365.0 * avg_order_value
         AS expected_revenue
FROM per"""

GENDER_SPENDING_SQL = f"""WITH {INFO}, {ORDERS}, {STATS},
m AS (SELECT gender FROM pi WHERE gender IN (0, 1) GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1),
c AS (SELECT pi.partner_id, CASE WHEN pi.gender IN (0, 1) THEN pi.gender ELSE (SELECT gender FROM m) END AS gender
      FROM pi JOIN partner p ON p.partner_id = pi.partner_id WHERE p.is_customer = 1 AND p.is_supplier = 0)
SELECT c.gender, count(*) AS customers, count(st.n) AS buyers, coalesce(sum(st.n), 0) AS orders,
       coalesce(sum(st.monetary), 0) AS revenue,
       CASE WHEN count(st.n) > 0 THEN CAST(coalesce(sum(st.monetary), 0) AS DOUBLE) / count(st.n) END AS revenue_per_buyer
FROM c LEFT JOIN st ON st.partner_id = c.partner_id GROUP BY c.gender"""

REACTIVATED_CUSTOMERS_SQL = f"""WITH {ORDERS},
d AS (SELECT DISTINCT partner_id, CAST(create_date AS DATE) AS day FROM o
      WHERE partner_id IS NOT NULL AND create_date IS NOT NULL),
g AS (SELECT day, day - lag(day) OVER (PARTITION BY partner_id ORDER BY day) AS gap FROM d)
SELECT CAST(date_trunc('month', day) AS DATE) AS period, count(*) AS reactivated_buyers, avg(gap) AS avg_gap_days
FROM g WHERE gap > 180 GROUP BY 1"""

SQL: dict[str, str] = {
    "reactivated_customers": REACTIVATED_CUSTOMERS_SQL,
    "gender_spending": GENDER_SPENDING_SQL,
    "return_rate_by_product": RETURN_RATE_BY_PRODUCT_SQL,
    "customer_lifetime_value": CUSTOMER_LIFETIME_VALUE_SQL,
    "product_returns": PRODUCT_RETURNS_SQL,
    "table_profile": TABLE_PROFILE_SQL,
    "validate_relationships": VALIDATE_RELATIONSHIPS_SQL,
    "dedupe_shop_orders": DEDUPE_SHOP_ORDERS_SQL,
    "dedupe_order_details": DEDUPE_ORDER_DETAILS_SQL,
    "dedupe_partner_info": DEDUPE_PARTNER_INFO_SQL,
    "partner_quality_summary": PARTNER_QUALITY_SUMMARY_SQL,
    "birthday_outliers": BIRTHDAY_OUTLIERS_SQL,
    "partner_age": PARTNER_AGE_SQL,
    "average_age": AVERAGE_AGE_SQL,
    "impute_age": IMPUTE_AGE_SQL,
    "gender_violations": GENDER_VIOLATIONS_SQL,
    "gender_mode": GENDER_MODE_SQL,
    "impute_gender": IMPUTE_GENDER_SQL,
    "preferred_address": PREFERRED_ADDRESS_SQL,
    "backfill_address": BACKFILL_ADDRESS_SQL,
    "clean_shipping_address": CLEAN_SHIPPING_ADDRESS_SQL,
    "canonical_ward": CANONICAL_WARD_SQL,
    "order_region": ORDER_REGION_SQL,
    "name_case_audit": NAME_CASE_AUDIT_SQL,
    "clean_names": CLEAN_NAMES_SQL,
    "clean_whitespace": CLEAN_WHITESPACE_SQL,
    "email_audit": EMAIL_AUDIT_SQL,
    "clean_emails": CLEAN_EMAILS_SQL,
    "partner_lookup": PARTNER_LOOKUP_SQL,
    "duplicate_partner_candidates": DUPLICATE_PARTNER_CANDIDATES_SQL,
    "apply_record_fixes": APPLY_RECORD_FIXES_SQL,
    "clean_shop_orders": CLEAN_SHOP_ORDERS_SQL,
    "customer_clean": CUSTOMER_CLEAN_SQL,
    "customer_spending": CUSTOMER_SPENDING_SQL,
    "customer_order_frequency": CUSTOMER_ORDER_FREQUENCY_SQL,
    "customer_monetary": CUSTOMER_MONETARY_SQL,
    "customer_recency": CUSTOMER_RECENCY_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "dormant_customers": DORMANT_CUSTOMERS_SQL,
    "age_group_distribution": AGE_GROUP_DISTRIBUTION_SQL,
    "age_group_spending": AGE_GROUP_SPENDING_SQL,
    "customer_type_sales": CUSTOMER_TYPE_SALES_SQL,
    "province_customer_counts": PROVINCE_CUSTOMER_COUNTS_SQL,
    "top_customers": TOP_CUSTOMERS_SQL,
    "customer_concentration": CUSTOMER_CONCENTRATION_SQL,
    "rfm_segments": RFM_SEGMENTS_SQL,
    "product_sales": PRODUCT_SALES_SQL,
    "sales_overview": SALES_OVERVIEW_SQL,
    "sales_trend": SALES_TREND_SQL,
    "best_selling_products": BEST_SELLING_PRODUCTS_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "product_consistency": PRODUCT_CONSISTENCY_SQL,
    "product_monthly_rank": PRODUCT_MONTHLY_RANK_SQL,
    "region_sales": REGION_SALES_SQL,
    "region_monthly_sales": REGION_MONTHLY_SALES_SQL,
    "category_monthly_sales": CATEGORY_MONTHLY_SALES_SQL,
    "sales_by_weekday": SALES_BY_WEEKDAY_SQL,
    "top_products_per_region": TOP_PRODUCTS_PER_REGION_SQL,
    "basket_size_stats": BASKET_SIZE_STATS_SQL,
    "order_value_bands": ORDER_VALUE_BANDS_SQL,
    "unsold_products": UNSOLD_PRODUCTS_SQL,
    "order_line_mismatch": ORDER_LINE_MISMATCH_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "monthly_new_returning_customers": MONTHLY_NEW_RETURNING_CUSTOMERS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "repeat_purchase_rate": REPEAT_PURCHASE_RATE_SQL,
}
