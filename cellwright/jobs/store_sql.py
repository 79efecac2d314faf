"""Check SQL (DuckDB dialect) for the store jobs, used as independent checks.

Each constant computes the same rows as the job of the same name, straight
from the ``cell_puts`` and ``store_families`` tables registered as views.
"""

# Valid puts and current cells, shared by the checks below.
_CURRENT = """
WITH valid AS (
    SELECT p.* FROM cell_puts p
    JOIN (SELECT DISTINCT table_name, family FROM store_families) f
      ON p.table_name = f.table_name AND p.family = f.family
    WHERE p.row_key <> '' AND p.qualifier IS NOT NULL AND p.value IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, row_key, family, qualifier ORDER BY seq DESC, value DESC) AS rn
    FROM valid
),
cur AS (SELECT table_name, row_key, family, qualifier, value, seq FROM ranked WHERE rn = 1)
"""

TABLE_SCAN = _CURRENT + """
SELECT row_key, family, qualifier, value, seq FROM cur WHERE table_name = 'members'
"""

ROW_GET = _CURRENT + """
SELECT family, qualifier, value FROM cur WHERE table_name = 'members' AND row_key = 'u000000000000'
"""

ROW_REGEX_FILTER = _CURRENT + """
SELECT row_key, family, qualifier, value FROM cur
WHERE table_name = 'members' AND regexp_matches(row_key, '0{8}1[A-Za-z0-9_]', 's')
"""

CELL_PROJECT = _CURRENT + """
SELECT row_key,
       max(CASE WHEN family = 'basicInfo' AND qualifier = 'name' THEN value END) AS name,
       max(CASE WHEN family = 'basicInfo' AND qualifier = 'age' THEN value END) AS age,
       max(CASE WHEN family = 'moreInfo' AND qualifier = 'city' THEN value END) AS city,
       max(CASE WHEN family = 'moreInfo' AND qualifier = 'tel' THEN value END) AS tel
FROM cur WHERE table_name = 'members' GROUP BY row_key
"""

CELL_FLATTEN = _CURRENT + """
SELECT row_key, family || ':' || qualifier AS "column", value FROM cur
WHERE table_name = 'members' AND (family, qualifier) IN (
    ('basicInfo', 'name'), ('basicInfo', 'age'), ('moreInfo', 'city'), ('moreInfo', 'tel'))
"""

CELL_STORE_LOAD_JOB = _CURRENT + """
SELECT table_name, row_key, family, qualifier, value FROM cur WHERE table_name IN ('members', 'accounts')
"""

TABLE_COMPACT = _CURRENT + """
SELECT table_name, row_key, family, qualifier, value, seq FROM cur WHERE table_name IN ('members', 'accounts')
"""

CELL_TABLE_EXPORT = _CURRENT + """
SELECT 'rowkey->' || row_key || ',family->' || family || ',qualifier->' || qualifier || ',value->' || value AS record
FROM cur WHERE table_name = 'members'
"""

FAMILY_USAGE = _CURRENT + """
SELECT table_name, family, count(DISTINCT row_key) AS rows, count(*) AS cells,
       count(DISTINCT qualifier) AS qualifiers, CAST(sum(length(value)) AS BIGINT) AS value_chars
FROM cur GROUP BY table_name, family
"""

ROW_WIDTH_REPORT = _CURRENT + """
, w AS (SELECT table_name, row_key, count(DISTINCT put_id) AS writes FROM valid GROUP BY 1, 2)
SELECT c.table_name, c.row_key, count(*) AS cells, any_value(w.writes) AS writes,
       CAST(sum(length(c.value)) AS BIGINT) AS value_chars
FROM cur c JOIN w USING (table_name, row_key) GROUP BY c.table_name, c.row_key
"""

PUT_QUARANTINE = """
WITH declared AS (SELECT DISTINCT table_name FROM store_families),
fams AS (SELECT DISTINCT table_name, family FROM store_families)
SELECT DISTINCT p.put_id,
  CASE WHEN d.table_name IS NULL THEN 'undeclared_table'
       WHEN p.family IS NULL THEN 'null_family'
       WHEN f.family IS NULL THEN 'undeclared_family'
       WHEN p.row_key = '' THEN 'empty_row_key'
       WHEN p.qualifier IS NULL THEN 'null_qualifier'
       WHEN p.value IS NULL THEN 'null_value' END AS reason
FROM cell_puts p
LEFT JOIN declared d ON p.table_name = d.table_name
LEFT JOIN fams f ON p.table_name = f.table_name AND p.family = f.family
WHERE d.table_name IS NULL OR p.family IS NULL OR f.family IS NULL OR p.row_key = ''
   OR p.qualifier IS NULL OR p.value IS NULL
"""

TABLE_SCAN_AS_OF = """
WITH valid AS (
    SELECT p.* FROM cell_puts p
    JOIN (SELECT DISTINCT table_name, family FROM store_families) f
      ON p.table_name = f.table_name AND p.family = f.family
    WHERE p.row_key <> '' AND p.qualifier IS NOT NULL AND p.value IS NOT NULL
      AND p.loaded_at <= TIMESTAMP '2026-12-01 00:00:00'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, row_key, family, qualifier ORDER BY seq DESC, value DESC) AS rn
    FROM valid
)
SELECT table_name, row_key, family, qualifier, value FROM ranked
WHERE rn = 1 AND table_name IN ('members', 'accounts')
"""

CELL_UPSERT_BATCH = """
WITH valid AS (
    SELECT p.* FROM cell_puts p
    JOIN (SELECT DISTINCT table_name, family FROM store_families) f
      ON p.table_name = f.table_name AND p.family = f.family
    WHERE p.row_key <> '' AND p.qualifier IS NOT NULL AND p.value IS NOT NULL
      AND p.loaded_at < TIMESTAMP '2026-12-02 00:00:00'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, row_key, family, qualifier ORDER BY seq DESC, value DESC) AS rn
    FROM valid
)
SELECT table_name, row_key, family, qualifier, value FROM ranked
WHERE rn = 1 AND table_name IN ('members', 'accounts')
"""

_STATE = """
WITH valid AS (
    SELECT p.* FROM cell_puts p
    JOIN (SELECT DISTINCT table_name, family FROM store_families) f
      ON p.table_name = f.table_name AND p.family = f.family
    WHERE p.row_key <> '' AND p.qualifier IS NOT NULL AND p.value IS NOT NULL
)
"""

CELL_CHANGES = _STATE + """
, s1 AS (SELECT table_name, row_key, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY seq DESC, value DESC) rn
    FROM valid WHERE loaded_at <= TIMESTAMP '2026-11-01 00:00:00') WHERE rn = 1),
s2 AS (SELECT table_name, row_key, family, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY seq DESC, value DESC) rn
    FROM valid WHERE loaded_at <= TIMESTAMP '2026-12-01 00:00:00') WHERE rn = 1)
SELECT s2.table_name, s2.row_key, s2.family, s2.qualifier, s1.value AS old_value, s2.value AS new_value
FROM s2 LEFT JOIN s1 USING (table_name, row_key, family, qualifier)
WHERE s1.value IS NULL OR s1.value <> s2.value
"""

LATE_PUTS = _STATE + """
SELECT DISTINCT p.put_id, p.table_name, p.row_key, p.family, p.qualifier, p.seq,
       (SELECT max(q.seq) FROM valid q
         WHERE q.table_name = p.table_name AND q.row_key = p.row_key AND q.family = p.family
           AND q.qualifier = p.qualifier AND q.loaded_at < p.loaded_at) AS newer_seq
FROM valid p
WHERE newer_seq > p.seq
"""

WRITE_CONFLICTS = _STATE + """
, top AS (SELECT table_name, row_key, family, qualifier, max(seq) AS seq FROM valid GROUP BY 1, 2, 3, 4)
SELECT v.table_name, v.row_key, v.family, v.qualifier, v.seq,
       count(DISTINCT v.value) AS n_values, max(v.value) AS winner
FROM valid v JOIN top USING (table_name, row_key, family, qualifier, seq)
GROUP BY 1, 2, 3, 4, 5 HAVING count(DISTINCT v.value) >= 2
"""

INVERTED_INDEX_JOB = _CURRENT + """
SELECT value AS row_key, 'f1' AS family, row_key AS qualifier, row_key AS value FROM cur
WHERE table_name = 'members' AND family = 'basicInfo' AND qualifier = 'age' AND value <> ''
"""

INVERTED_INDEX_LIST_VIEW = _CURRENT + """
SELECT value AS age, count(*) AS members, list_sort(list(row_key)) AS row_keys FROM cur
WHERE table_name = 'members' AND family = 'basicInfo' AND qualifier = 'age' AND value <> ''
GROUP BY value
"""

SECONDARY_INDEX_JOB = _CURRENT + """
SELECT 'accounts-' || qualifier AS table_name, value AS row_key, 'f1' AS family, 'ID' AS qualifier,
       max(row_key) AS value
FROM cur WHERE table_name = 'accounts' AND family = 'f1' AND qualifier IN ('name', 'city') AND value <> ''
GROUP BY qualifier, value
"""

SECONDARY_INDEX_REBUILD = SECONDARY_INDEX_JOB

INDEX_COLLISIONS = _CURRENT + """
SELECT 'accounts-' || qualifier AS table_name, value AS index_value, count(*) AS row_count, max(row_key) AS kept
FROM cur WHERE table_name = 'accounts' AND family = 'f1' AND qualifier IN ('name', 'city') AND value <> ''
GROUP BY qualifier, value HAVING count(*) >= 2
"""

INDEX_LOOKUP = _CURRENT + """
, names AS (SELECT value, count(*) AS holders, max(row_key) AS kept FROM cur
            WHERE table_name = 'accounts' AND family = 'f1' AND qualifier = 'name' AND value <> ''
            GROUP BY value),
chosen AS (SELECT kept FROM names ORDER BY holders DESC, value ASC LIMIT 1)
SELECT row_key, family, qualifier, value FROM cur
WHERE table_name = 'accounts' AND row_key IN (SELECT kept FROM chosen)
"""

INDEX_DRIFT = _STATE + """
, old_cur AS (SELECT row_key, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY seq DESC, value DESC) rn
    FROM valid WHERE loaded_at < TIMESTAMP '2026-12-01 00:00:00'
      AND table_name = 'accounts' AND family = 'f1' AND qualifier IN ('name', 'city')) WHERE rn = 1),
new_cur AS (SELECT row_key, qualifier, value FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY seq DESC, value DESC) rn
    FROM valid WHERE table_name = 'accounts' AND family = 'f1' AND qualifier IN ('name', 'city')) WHERE rn = 1),
old_ix AS (SELECT qualifier, value, max(row_key) AS k FROM old_cur WHERE value <> '' GROUP BY 1, 2),
new_ix AS (SELECT qualifier, value, max(row_key) AS k FROM new_cur WHERE value <> '' GROUP BY 1, 2)
SELECT 'accounts-' || coalesce(o.qualifier, n.qualifier) AS table_name, coalesce(o.value, n.value) AS index_value,
       o.k AS old_row_key, n.k AS new_row_key
FROM old_ix o FULL OUTER JOIN new_ix n ON o.qualifier = n.qualifier AND o.value = n.value
WHERE o.k IS DISTINCT FROM n.k
"""

REDUCE_SIDE_JOIN = _CURRENT + """
, acc AS (SELECT row_key AS account_key,
                 max(CASE WHEN qualifier = 'owner' THEN value END) AS owner_key,
                 max(CASE WHEN qualifier = 'name' THEN value END) AS account_name
          FROM cur WHERE table_name = 'accounts' AND family = 'f1' GROUP BY row_key),
mem AS (SELECT row_key AS owner_key,
               max(CASE WHEN family = 'basicInfo' AND qualifier = 'name' THEN value END) AS owner_name
        FROM cur WHERE table_name = 'members' GROUP BY row_key)
SELECT a.account_key, a.owner_key, m.owner_name, a.account_name
FROM acc a JOIN mem m ON a.owner_key = m.owner_key
"""

STREAM_LATE_PUTS = LATE_PUTS.replace(
    "SELECT DISTINCT p.put_id, p.table_name, p.row_key, p.family, p.qualifier, p.seq,",
    "SELECT DISTINCT p.put_id,",
)

CELL_HISTORY_JOB = _CURRENT + """
, versions AS (
    SELECT table_name, row_key, family, qualifier, seq, max(value) AS value FROM valid GROUP BY ALL
)
SELECT table_name, row_key, family, qualifier, seq AS valid_from,
       lead(seq) OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY seq) AS valid_to, value
FROM versions
"""

STORE_BACKUP_JOB = _CURRENT + """
SELECT f.table_name || '-backup' AS table_name, f.family, f.compression, f.block_encoding, count(cur.row_key) AS cells
FROM store_families f LEFT JOIN cur ON f.table_name = cur.table_name AND f.family = cur.family
GROUP BY ALL
"""

TABLE_RECREATE_JOB = _CURRENT + """
SELECT row_key, CASE family WHEN 'basicInfo' THEN 'b' WHEN 'moreInfo' THEN 'm' ELSE family END AS family, qualifier, value
FROM cur WHERE table_name = 'members'
"""

# Repeated rows of a put are copies, so any of them will do.
STREAM_WRITE_ACTIVITY = """
WITH puts AS (
    SELECT DISTINCT p.*, f.family IS NULL OR p.row_key = '' OR p.qualifier IS NULL OR p.value IS NULL AS bad
    FROM cell_puts p LEFT JOIN (SELECT DISTINCT table_name, family FROM store_families) f
      ON p.table_name = f.table_name AND p.family = f.family
)
SELECT table_name, date_trunc('hour', make_timestamp(seq)) AS hour, count(*) AS writes,
       count_if(bad) AS invalid, max(epoch_us(loaded_at) - seq) AS max_delay
FROM puts GROUP BY ALL
"""

OWNER_HISTORY_JOB = _CURRENT + """
, versions AS (
    SELECT table_name, row_key, family, qualifier, seq, max(value) AS value FROM valid GROUP BY ALL
),
names AS (SELECT * FROM versions WHERE table_name = 'members' AND family = 'basicInfo' AND qualifier = 'name'),
tels AS (SELECT * FROM versions WHERE table_name = 'members' AND family = 'moreInfo' AND qualifier = 'tel')
SELECT o.row_key AS account_key, o.seq, o.value AS owner_key, n.value AS owner_name, t.value AS owner_tel
FROM (SELECT * FROM versions WHERE table_name = 'accounts' AND family = 'f1' AND qualifier = 'owner') o
ASOF LEFT JOIN names n ON o.value = n.row_key AND o.seq >= n.seq
ASOF LEFT JOIN tels t ON o.value = t.row_key AND o.seq >= t.seq
"""

MEMBER_PURGE_JOB = _CURRENT + """
, state AS (
    SELECT * FROM valid WHERE loaded_at <= TIMESTAMP '2026-12-01 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY seq DESC, value DESC) = 1
),
owners AS (SELECT value FROM state WHERE table_name = 'accounts' AND family = 'f1' AND qualifier = 'owner'),
purged AS (SELECT DISTINCT row_key FROM state WHERE table_name = 'members' AND row_key NOT IN (SELECT value FROM owners))
SELECT row_key, family, qualifier, value FROM valid
WHERE table_name = 'members'
  AND NOT (seq <= epoch_us(TIMESTAMP '2026-12-01 00:00:00') AND row_key IN (SELECT row_key FROM purged))
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY seq DESC, value DESC) = 1
"""

STORE_BULK_LOAD_JOB = _CURRENT + """
, sizes AS (SELECT table_name, row_key, count(*) AS n FROM cur GROUP BY ALL),
sums AS (
    SELECT *, sum(n) OVER (PARTITION BY table_name ORDER BY row_key) - n AS before, sum(n) OVER (PARTITION BY table_name) AS total
    FROM sizes
)
SELECT table_name, CAST(2 * (before * 16 // total) + CAST(n * 16 > total AS INTEGER) AS INTEGER) AS region,
       row_key, family, qualifier, value
FROM cur JOIN sums USING (table_name, row_key)
"""
