"""DuckDB reference SQL that defines the expected results of the catalog queries for the tests."""


def _fields(tables: str, keys: str, column: str = "table_fields") -> str:
    return f"""(
    SELECT * EXCLUDE (field, n, description), field.*
    FROM (SELECT *, unnest({column}) AS field, generate_subscripts({column}, 1) AS n FROM {tables})
    WHERE field.field_name IS NOT NULL
    QUALIFY n = min(n) OVER (PARTITION BY {keys}, field.field_name))"""


_CURRENT_TABLES_CTE = f"""
WITH latest AS (
    SELECT *, min(scanned_at) OVER (PARTITION BY table_fqn) AS first_seen,
           scanned_at < max(scanned_at) OVER (PARTITION BY service_name) AS is_deleted
    FROM schema_scans
    QUALIFY row_number() OVER (PARTITION BY table_fqn ORDER BY scanned_at DESC) = 1),
present AS (FROM latest WHERE NOT is_deleted),
fields AS {_fields("present", "table_fqn")}"""

CATALOG_COLUMNS = f"""{_CURRENT_TABLES_CTE}
SELECT table_fqn, n::int AS ordinal, service_name, engine_name, table_kind,
       description AS table_description, table_fields[n].field_name AS field_name,
       table_fields[n].data_type AS data_type, table_fields[n].description AS field_description,
       first_seen, scanned_at AS last_seen, is_deleted
FROM (SELECT *, unnest(if(len(table_fields) > 0, generate_series(1, len(table_fields)), [0])) AS n
      FROM latest)"""

SCHEMA_CHANGES = f"""
WITH scans AS (
    SELECT *, lag(scanned_at) OVER w AS previous_scan, lead(scanned_at) OVER w AS next_scan
    FROM (SELECT DISTINCT * FROM schema_scans WHERE table_fields IS NOT NULL)
    WINDOW w AS (PARTITION BY table_fqn ORDER BY scanned_at)),
fields AS {_fields("scans", "table_fqn, scanned_at")}
SELECT table_fqn, scanned_at, field_name, previous_scan,
       CASE WHEN was_there IS NULL THEN 'added' WHEN is_there IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change_kind, old_type, new_type
FROM (SELECT table_fqn, scanned_at, previous_scan, field_name, data_type AS new_type,
             true AS is_there FROM fields WHERE previous_scan IS NOT NULL)
FULL JOIN (SELECT table_fqn, next_scan AS scanned_at, fields.scanned_at AS previous_scan,
                  field_name, data_type AS old_type, true AS was_there
           FROM fields WHERE next_scan IS NOT NULL)
USING (table_fqn, scanned_at, previous_scan, field_name)
WHERE change_kind != 'retyped' OR old_type IS DISTINCT FROM new_type"""

FOREIGN_KEYS = rf"""{_CURRENT_TABLES_CTE}
SELECT k.table_fqn, k.field_name, target_table, target_field,
       CASE WHEN t.table_fqn IS NULL THEN 'missing_table'
            WHEN f.field_name IS NULL THEN 'missing_field'
            WHEN f.data_type IS DISTINCT FROM k.data_type THEN 'type_mismatch'
            ELSE 'ok' END AS status
FROM (SELECT *, regexp_extract(refers_to, '(?s)^(.*)\.', 1) AS target_table,
             regexp_extract(refers_to, '[^.]*$') AS target_field
      FROM fields WHERE refers_to IS NOT NULL) k
LEFT JOIN present t ON t.table_fqn = target_table
LEFT JOIN fields f ON f.table_fqn = target_table AND f.field_name = target_field"""

MIRROR_MISMATCHES = rf"""{_CURRENT_TABLES_CTE},
mirrors AS (
    SELECT table_fqn, regexp_replace(table_fqn, '^[^.]*\.', '') AS local_name,
           count(*) OVER (PARTITION BY local_name)::int AS copies
    FROM present WHERE table_fields IS NOT NULL)
SELECT local_name, field_name, copies, count(*)::int AS copies_with_field,
       count(DISTINCT lower(coalesce(data_type, '')))::int AS distinct_types
FROM mirrors JOIN fields USING (table_fqn) WHERE copies > 1
GROUP BY ALL HAVING copies_with_field < copies OR distinct_types > 1"""

TERM_MATCHES = f"""{_CURRENT_TABLES_CTE}
FROM (
    SELECT term, table_fqn, engine_name, contains(lower(table_fqn), term) AS in_name,
           coalesce(contains(lower(description), term), false) AS in_description,
           coalesce(len(list_filter(table_fields, lambda f: contains(lower(f.field_name), term)
               OR contains(lower(f.description), term))), 0)::int AS matching_fields
    FROM (SELECT *, unnest(['revenue', 'region', 'tổng hợp']) AS term FROM present))
WHERE in_name OR in_description OR matching_fields > 0"""

DOCUMENTATION = f"""{_CURRENT_TABLES_CTE}
SELECT *, CASE WHEN (table_fqn, field_name) NOT IN (SELECT (table_fqn, field_name) FROM fields)
                   THEN 'not_in_database'
               WHEN description IS NULL THEN 'undocumented' ELSE 'documented' END AS status
FROM (
    SELECT table_fqn, field_name, data_type,
           CASE WHEN trim(d.description, ' ') != '' THEN d.description
                WHEN trim(s.description, ' ') != '' THEN s.description END AS description,
           coalesce(list_unique(tests), 0)::int AS test_count
    FROM {_fields("model_nodes", "table_fqn", "field_docs")} d
    FULL JOIN (FROM fields SEMI JOIN model_nodes USING (table_fqn)) s
         USING (table_fqn, field_name))"""

TAG_SELECTION = """
WITH chosen AS (
    FROM (SELECT *, unnest(['staging', 'mart', 'daily']) AS tag FROM model_nodes)
    WHERE node_kind = 'model' AND list_contains(tags, tag)),
tests AS (
    SELECT DISTINCT table_fqn, doc.field_name AS field_name, unnest(doc.tests) AS test
    FROM (SELECT table_fqn, unnest(field_docs) AS doc FROM model_nodes)),
counted AS (
    SELECT *, (SELECT count(field_name || test) FROM tests WHERE table_fqn = c.table_fqn) AS tested,
           (SELECT count(*) FROM chosen other
            WHERE other.tag = c.tag AND list_contains(c.depends_on, other.table_fqn)) AS inside
    FROM chosen c)
SELECT tag, table_fqn, built_as, tested::int AS test_count, inside::int AS inputs_inside,
       (coalesce(list_unique(depends_on), 0) - inside)::int AS inputs_outside
FROM counted"""

BUILD_ORDER = """
WITH RECURSIVE
inputs AS (SELECT DISTINCT table_fqn AS child, unnest(depends_on) AS parent FROM model_nodes),
edges AS (FROM inputs WHERE parent IN (SELECT table_fqn FROM model_nodes)),
ancestry (child, parent) AS (
    FROM edges
    UNION SELECT a.child, e.parent FROM ancestry a JOIN edges e ON e.child = a.parent),
stuck AS (
    SELECT child FROM ancestry WHERE parent IN (SELECT child FROM ancestry WHERE child = parent)),
depths (node, depth) AS (
    SELECT table_fqn, 0 FROM model_nodes WHERE table_fqn NOT IN (FROM stuck)
    UNION SELECT child, depth + 1 FROM depths JOIN edges ON parent = node
          WHERE child NOT IN (FROM stuck))
SELECT table_fqn, (SELECT max(depth) FROM depths WHERE node = table_fqn) AS wave,
       table_fqn IN (FROM stuck) AS blocked,
       (SELECT count(parent) FROM (FROM inputs EXCEPT FROM edges) WHERE child = table_fqn)::int
           AS unknown_inputs
FROM model_nodes"""

DOCUMENTATION_COVERAGE = f"""
SELECT array_to_string(string_split(table_fqn, '.')[:2], '.') AS schema_name,
       count(DISTINCT table_fqn) AS tables, count(*) FILTER (present) AS fields,
       count(*) FILTER (status = 'documented') AS documented_fields,
       count(*) FILTER (present AND test_count > 0) AS tested_fields,
       count(*) FILTER (NOT present) AS vanished_fields,
       round(100 * documented_fields / nullif(fields, 0), 2)::decimal(5, 2) AS documented_pct
FROM (SELECT *, status != 'not_in_database' AS present FROM ({DOCUMENTATION})) GROUP BY 1"""
