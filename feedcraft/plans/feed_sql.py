"""Reference SQL (DuckDB dialect) for the supplier feed jobs.

Each constant states what one job returns, written independently of the
Spark code; the tests run it over the same Parquet tables and compare.
"""

# Unicode-aware trim (NBSP included) and the plain decimal number pattern.
def trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\pZ]+|[\\s\\pZ]+$', '', 'g')"


def blank_null(x: str) -> str:
    return f"nullif({trim(x)}, '')"


NUMBER = "^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def quantity(x: str) -> str:
    t = trim(x)
    return (f"coalesce(CASE WHEN regexp_full_match({t}, '{NUMBER}') "
            f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END, 0)")


def price(x: str) -> str:
    t = f"regexp_replace({x}, '[\\s\\pZ€]', '', 'g')"
    fixed = (f"CASE WHEN length({t}) - length(replace({t}, ',', '')) = 1 AND NOT contains({t}, '.') "
             f"THEN replace({t}, ',', '.') ELSE {t} END")
    return (f"TRY_CAST(round(CASE WHEN regexp_full_match({fixed}, '{NUMBER}') "
            f"THEN TRY_CAST({fixed} AS DECIMAL(30,8)) END, 2) AS DECIMAL(15,4))")


def cell(header: str) -> str:
    return f"CASE WHEN {header} IS NULL THEN NULL ELSE fields[{header}] END"


CFG = """cfg AS (SELECT name AS feed, columns['sku'] AS sku_h, columns['quantity'] AS qty_h, columns['name'] AS name_h,
             columns['brand'] AS brand_h, columns['url'] AS url_h, columns['price'] AS price_h, match_by,
             warehouse_id, price_vat_rate FROM feed_config WHERE enabled)"""

OK_FEEDS = """ok AS (SELECT r.feed FROM feed_row r JOIN cfg c USING (feed) GROUP BY r.feed
            HAVING bool_or(coalesce(list_contains(map_keys(r.fields), c.sku_h), false))
               AND bool_or(coalesce(list_contains(map_keys(r.fields), c.qty_h), false)))"""

LATEST = "latest AS (SELECT feed, max(snapshot_ts) AS snapshot_ts FROM feed_row GROUP BY feed)"


def offers_cte(latest_only: bool = False) -> str:
    latest_filter = "AND (r.feed, r.snapshot_ts) IN (SELECT (feed, snapshot_ts) FROM latest)" if latest_only else ""
    return f"""{CFG}, {OK_FEEDS}, {LATEST},
rows AS (SELECT * FROM (SELECT r.*, row_number() OVER (PARTITION BY r.file, r.line_no) AS rn FROM feed_row r
         WHERE r.feed IN (SELECT feed FROM ok) {latest_filter}) WHERE rn = 1),
offers AS (SELECT r.feed, r.file, r.line_no, r.snapshot_ts, c.match_by, {blank_null(cell('c.sku_h'))} AS key,
           {quantity(cell('c.qty_h'))} AS quantity, {cell('c.qty_h')} AS quantity_raw,
           {blank_null(cell('c.name_h'))} AS name, {blank_null(cell('c.brand_h'))} AS brand,
           {blank_null(cell('c.url_h'))} AS url, {price(cell('c.price_h'))} AS price, {cell('c.price_h')} AS price_raw,
           c.warehouse_id
           FROM rows r JOIN cfg c USING (feed))"""


KEYS = f"""keys AS (SELECT DISTINCT match_by, key, product_id FROM (
    SELECT 'sku' AS match_by, {blank_null('sku')} AS key, product_id FROM catalog_product
    UNION ALL SELECT 'model', {blank_null('model')}, product_id FROM catalog_product
    UNION ALL SELECT 'ean', {blank_null('ean')}, product_id FROM catalog_product
    UNION ALL SELECT 'old_sku', l.old_sku, p.product_id FROM legacy_sku l JOIN catalog_product p
        ON {blank_null('l.model')} = {blank_null('p.model')} WHERE l.old_sku <> '') WHERE key IS NOT NULL),
counted AS (SELECT *, count(*) OVER (PARTITION BY match_by, key) AS n_matches FROM keys)"""

NORMALIZED_OFFERS_SQL = f"""WITH {offers_cte()}
SELECT feed, file, line_no, snapshot_ts, match_by, key, quantity, quantity_raw, name, brand, url, price, price_raw,
       warehouse_id FROM offers"""

DIRECT_MATCHES_SQL = f"""WITH {offers_cte()}, {KEYS}
SELECT o.file, o.line_no, o.feed, o.match_by, o.key, k.product_id, k.n_matches
FROM offers o JOIN counted k ON o.match_by = k.match_by AND o.key = k.key WHERE o.match_by IN ('sku', 'model', 'ean')"""

LEGACY_MATCHES_SQL = f"""WITH {offers_cte()}, {KEYS}
SELECT o.file, o.line_no, o.feed, o.key, k.product_id, k.n_matches
FROM offers o JOIN counted k ON o.match_by = k.match_by AND o.key = k.key WHERE o.match_by = 'old_sku'"""

UNMATCHED_OFFERS_SQL = f"""WITH {offers_cte()}, {KEYS}
SELECT file, line_no, feed, key, name, brand, price,
       CASE WHEN key IS NULL THEN 'blank_key' ELSE 'no_match' END AS reason
FROM offers o WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.match_by = o.match_by AND k.key = o.key)"""

# Every unmatched offer's name against all catalog names that share a word with it.
SUGGESTED_MATCHES_SQL = f"""WITH u AS ({UNMATCHED_OFFERS_SQL}),
o AS (SELECT DISTINCT name FROM u WHERE name IS NOT NULL),
c AS (SELECT product_id, name FROM product_text t WHERE language_id = 1 AND {blank_null('name')} IS NOT NULL
      AND product_id IN (SELECT product_id FROM catalog_product)),
ow AS (SELECT name, unnest(list_distinct(string_split_regex(lower({trim('name')}), '[\\s\\pZ]+'))) AS word FROM o),
cw AS (SELECT product_id, unnest(list_distinct(string_split_regex(lower({trim('name')}), '[\\s\\pZ]+'))) AS word FROM c),
os AS (SELECT name, count(*) AS size FROM ow GROUP BY name), cs AS (SELECT product_id, count(*) AS size FROM cw GROUP BY product_id),
p AS (SELECT name, product_id, count(*) AS shared FROM ow JOIN cw USING (word) GROUP BY name, product_id),
s AS (SELECT p.name, p.product_id, shared / (os.size + cs.size - shared) AS similarity
      FROM p JOIN os USING (name) JOIN cs USING (product_id)),
best AS (SELECT * FROM s WHERE similarity >= 0.5
         QUALIFY row_number() OVER (PARTITION BY name ORDER BY similarity DESC, product_id) = 1)
SELECT u.file, u.line_no, u.feed, u.key, u.name, best.product_id, best.similarity FROM u JOIN best USING (name)"""

_STOCK = f"""WITH {offers_cte(True)}, {KEYS},
m AS (SELECT o.*, k.product_id,
             row_number() OVER (PARTITION BY k.product_id, o.warehouse_id, o.feed ORDER BY o.file DESC, o.line_no DESC) AS rn
      FROM offers o JOIN keys k ON o.match_by = k.match_by AND o.key = k.key),
stock AS (SELECT product_id, warehouse_id, feed, quantity, quantity_raw, price, snapshot_ts FROM m WHERE rn = 1)"""

SUPPLIER_STOCK_SQL = _STOCK + "\nSELECT * FROM stock"

WAREHOUSE_STOCK_SQL = _STOCK + """
SELECT product_id, warehouse_id, CAST(max(quantity) AS BIGINT) AS quantity, count(*) AS feeds FROM stock GROUP BY 1, 2"""

MATCH_COVERAGE_SQL = f"""WITH {offers_cte(True)}, {KEYS},
t AS (SELECT o.feed, o.match_by, o.key, (SELECT count(*) FROM keys k WHERE k.match_by = o.match_by AND k.key = o.key) AS n
      FROM offers o)
SELECT f.name AS feed, f.match_by, count(t.feed) AS offers, count_if(coalesce(n, 0) > 0) AS matched,
       count_if(t.feed IS NOT NULL AND key IS NULL) AS blank_keys, count_if(coalesce(n, 0) > 1) AS multi,
       CASE WHEN count(t.feed) = 0 THEN 0.0 ELSE ((count_if(coalesce(n, 0) > 0) * 2000 + count(t.feed)) // (2 * count(t.feed))) / 10.0 END AS pct_matched
FROM feed_config f LEFT JOIN t ON t.feed = f.name WHERE f.enabled GROUP BY f.name, f.match_by"""

FEED_STATS_SQL = f"""WITH {CFG},
lines AS (SELECT r.feed, r.snapshot_ts, r.file, r.line_no, count(*) AS copies,
                 any_value({blank_null(cell('c.sku_h'))}) AS key, any_value({quantity(cell('c.qty_h'))}) AS quantity,
                 any_value({blank_null("list_filter(map_entries(r.fields), lambda e: lower(e.key) = 'ean')[1].value")}) AS ean
          FROM feed_row r JOIN cfg c USING (feed) GROUP BY ALL)
SELECT feed, snapshot_ts, CAST(sum(copies) AS BIGINT) AS rows_read, count_if(key IS NOT NULL) AS kept,
       count_if(key IS NOT NULL AND quantity > 0) AS in_stock, count_if(key IS NOT NULL AND quantity <= 0) AS out_of_stock,
       count_if(key IS NOT NULL AND ean IS NOT NULL) AS with_ean, count_if(key IS NOT NULL AND ean IS NULL) AS without_ean
FROM lines GROUP BY feed, snapshot_ts"""

LATE_SNAPSHOTS_SQL = """WITH s AS (SELECT feed, snapshot_ts, min(landed_at) AS first_landed FROM feed_row GROUP BY 1, 2),
n AS (SELECT a.feed, a.snapshot_ts, a.first_landed,
             (SELECT max(b.snapshot_ts) FROM s b WHERE b.feed = a.feed AND b.first_landed < a.first_landed) AS newer_snapshot
      FROM s a)
SELECT feed, snapshot_ts, first_landed, newer_snapshot,
       CAST(floor(date_diff('microsecond', snapshot_ts, first_landed) / 3600000000.0) AS BIGINT) AS delay_hours
FROM n WHERE newer_snapshot > snapshot_ts"""

NET_PRICES_SQL = f"""WITH {offers_cte()}
SELECT o.file, o.line_no, o.feed, o.price, CAST(round(o.price / c.price_vat_rate, 2) AS DECIMAL(15,4)) AS net_price
FROM offers o JOIN cfg c USING (feed) WHERE c.price_vat_rate IS NOT NULL AND o.price IS NOT NULL"""

FEED_REGISTRY_SQL = """SELECT name, enabled, delimiter, match_by, warehouse_id, CAST(coalesce(cardinality(columns), 0) AS INTEGER) AS roles,
       CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank FROM feed_config"""

_ENABLED_ROWS = f"""{CFG}, rows AS (SELECT * FROM (SELECT r.*, c.*, row_number() OVER (PARTITION BY r.file, r.line_no) AS rn
    FROM feed_row r JOIN cfg c USING (feed)) WHERE rn = 1)"""

RAW_QUANTITIES_SQL = f"""WITH {_ENABLED_ROWS}
SELECT file, line_no, {cell('qty_h')} AS raw, {quantity(cell('qty_h'))} AS quantity,
       coalesce(regexp_full_match({trim(cell('qty_h'))}, '{NUMBER}')
                AND TRY_CAST(trunc(TRY_CAST({trim(cell('qty_h'))} AS DOUBLE)) AS BIGINT) IS NOT NULL, false) AS valid
FROM rows"""

RAW_PRICES_SQL = f"""WITH {_ENABLED_ROWS}
SELECT file, line_no, {cell('price_h')} AS raw, {price(cell('price_h'))} AS price FROM rows WHERE price_h IS NOT NULL"""


# Enabled feeds whose configured sku or quantity header occurs in none of their rows.
REJECTED_FEEDS_SQL = """
WITH cfg AS (SELECT name AS feed, columns['sku'] AS sku_h, columns['quantity'] AS qty_h FROM feed_config WHERE enabled),
pres AS (SELECT r.feed, bool_or(coalesce(list_contains(map_keys(r.fields), c.sku_h), false)) AS has_sku,
                bool_or(coalesce(list_contains(map_keys(r.fields), c.qty_h), false)) AS has_qty
         FROM feed_row r JOIN cfg c USING (feed) GROUP BY r.feed)
SELECT * FROM (
  SELECT c.feed, CASE WHEN NOT coalesce(p.has_sku, false) THEN 'missing_sku_header'
                      WHEN NOT coalesce(p.has_qty, false) THEN 'missing_quantity_header' END AS reason
  FROM cfg c LEFT JOIN pres p USING (feed)) WHERE reason IS NOT NULL
"""

# Distinct records of enabled feeds with one role's raw cell.
def _role_cells(role: str) -> str:
    return f"""
WITH cfg AS (SELECT name AS feed, columns['{role}'] AS h FROM feed_config WHERE enabled),
rows AS (SELECT r.file, r.line_no, r.fields, c.h FROM feed_row r JOIN cfg c USING (feed)
         QUALIFY row_number() OVER (PARTITION BY r.file, r.line_no) = 1),
cells AS (SELECT file, line_no, {cell('h')} AS raw FROM rows)"""


# Names trimmed, inner whitespace collapsed, placeholders NULL, ';' turned into ','.
CLEAN_NAMES_SQL = _role_cells("name") + f""",
t AS (SELECT file, line_no, regexp_replace({trim('raw')}, '[\\s\\pZ]+', ' ', 'g') AS v FROM cells)
SELECT file, line_no, CASE WHEN v IN ('', 'N/A', '-', '—', 'TBA', 'null') THEN NULL ELSE replace(v, ';', ',') END AS name
FROM t
"""

# Quantity text read as its first digit run and an in-stock flag from stock words.
STOCK_TEXT_SQL = _role_cells("quantity") + """
SELECT file, line_no, raw, coalesce(TRY_CAST(nullif(regexp_extract(raw, '[0-9]+'), '') AS BIGINT), 0) AS number,
       coalesce(list_bool_or(list_transform(['skladem', 'skladom', 'ano', 'ihned', 'verfügbar', 'in stock', 'available'],
                                            lambda w: contains(lower(raw), w))), false) AS in_stock
FROM cells
"""

# One row per landed file: sorted distinct headers, distinct records, repeated
# lines, records with fewer cells than the file has headers, first arrival.
FEED_FILE_PROFILES_SQL = """
WITH base AS (SELECT file, any_value(feed) AS feed, min(snapshot_ts) AS snapshot_ts, min(landed_at) AS first_landed,
                     count(*) AS n, count(DISTINCT line_no) AS records FROM feed_row GROUP BY file),
hs AS (SELECT file, list_sort(list_distinct(flatten(list(map_keys(fields))))) AS hs FROM feed_row GROUP BY file),
recs AS (SELECT file, line_no, max(cardinality(fields)) AS k FROM feed_row GROUP BY file, line_no),
short AS (SELECT r.file, count(*) FILTER (WHERE r.k < len(h.hs)) AS s FROM recs r JOIN hs h USING (file) GROUP BY r.file)
SELECT b.file, b.feed, b.snapshot_ts, b.first_landed, array_to_string(h.hs, '|') AS headers, b.records,
       b.n - b.records AS duplicate_lines, s.s AS short_records
FROM base b JOIN hs h USING (file) JOIN short s USING (file)
"""
