"""Check SQL (DuckDB dialect) for the text jobs, used as independent checks.

These rebuild each file whole with ``string_agg`` in block order, which is
fine for a check on small inputs; the jobs themselves never do that.
"""


def _files(directory: str) -> str:
    """Visible files directly in ``directory`` with their whole text."""
    return f"""
files AS (
    SELECT path, string_agg(data, '' ORDER BY block_no) AS text FROM file_blocks
    WHERE starts_with(path, '{directory}')
      AND NOT contains(substr(path, {len(directory) + 1}), '/')
      AND NOT regexp_matches(path, '/[_.][^/]*$')
    GROUP BY path
)"""


def _lines(directory: str) -> str:
    """Lines with 1-based numbers: split at CRLF, CR or LF; a final terminator adds no line."""
    return "WITH " + _files(directory) + r""",
split AS (
    SELECT path, regexp_split_to_array(text, '\r\n|\r|\n') AS parts,
           regexp_matches(text, '(\r\n|\r|\n)$') AS ends_with_terminator, text
    FROM files
),
arr AS (
    SELECT path, CASE WHEN text = '' THEN []::VARCHAR[]
                      WHEN ends_with_terminator THEN parts[1:len(parts) - 1]
                      ELSE parts END AS lines
    FROM split
),
lines AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM arr
)
"""


def _tokens(directory: str) -> str:
    return "WITH " + _files(directory) + r""",
tokens AS (
    SELECT path, word FROM (
        SELECT path, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM files)
    WHERE word <> ''
)
"""


# Fields of a line: strip trailing space (incl. VT), split on runs; blank lines have none.
_FIELDS = r"""
CASE WHEN line <> '' AND regexp_full_match(line, '[ \t\x0B\f\r\n]+') THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(line, '[ \t\x0B\f\r\n]+$', ''), '[ \t\x0B\f\r\n]+') END
"""


def _items(directory: str) -> str:
    return _lines(directory) + f""",
parsed AS (SELECT path, line, line_no, {_FIELDS} AS f FROM lines),
items AS (
    SELECT path, f[1] AS item,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS qty,
           len(f) AS n_fields
    FROM parsed
),
valid_items AS (SELECT * FROM items WHERE n_fields >= 2 AND item <> '' AND qty IS NOT NULL)
"""


DOCUMENTS_WORD_COUNT = r"""
SELECT word, count(*) AS cnt FROM (
    SELECT unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM documents WHERE text IS NOT NULL)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_JOB = _tokens("/data/wc/") + "SELECT word, count(*) AS cnt FROM tokens GROUP BY word"

WORD_COUNT_BY_FILE = _tokens("/data/wc/") + "SELECT path, word, count(*) AS cnt FROM tokens GROUP BY path, word"

TOP_WORDS = _tokens("/data/wc/") + """
, counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word ASC) AS INTEGER) AS rank, word, cnt
FROM counts ORDER BY cnt DESC, word ASC LIMIT 100
"""

NUMBERED_LINE_SCAN = _lines("/data/wc/") + "SELECT path, CAST(line_no AS BIGINT) AS line_no, line FROM lines"

MULTI_INPUT_UNION = (
    "SELECT * FROM ("
    + _lines("/data/qty/")
    + "SELECT 'qty' AS source, path, line FROM lines) UNION ALL SELECT * FROM ("
    + _lines("/data/incoming/")
    + "SELECT 'incoming' AS source, path, line FROM lines)"
)

REPEATED_LINES = _lines("/data/wc/") + """
SELECT line, count(*) AS occurrences, count(DISTINCT path) AS files FROM lines
GROUP BY line HAVING count(*) >= 2
"""

ITEM_TOTALS_BY_SOURCE = _items("/data/qty/") + """
SELECT path, item, CAST(sum(qty) AS BIGINT) AS total FROM valid_items GROUP BY path, item
"""

ITEM_TOTALS_JOB = _items("/data/qty/") + """
SELECT CAST(CASE WHEN item IN ('shoes', 'hat') THEN 0 ELSE 1 END AS INTEGER) AS bucket, item,
       CAST(sum(qty) AS BIGINT) AS total
FROM valid_items GROUP BY item
"""

DEPT_TOTALS = _items("/data/qty/") + """
SELECT g.dept, count(DISTINCT v.item) AS items, count(*) AS lines, CAST(sum(v.qty) AS BIGINT) AS total
FROM valid_items v JOIN goods g ON v.item = g.item GROUP BY g.dept
"""

MAP_SIDE_JOIN = _items("/data/qty/") + """
SELECT v.item, CAST(sum(v.qty) AS BIGINT) AS total, any_value(g.dept) AS dept, any_value(g.unit_price) AS unit_price
FROM valid_items v JOIN goods g ON v.item = g.item GROUP BY v.item
"""

UNCATALOGED_ITEMS = _items("/data/qty/") + """
SELECT item, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS total FROM valid_items
WHERE item NOT IN (SELECT item FROM goods) GROUP BY item
"""

ITEM_TOTALS_QUARANTINE = _items("/data/incoming/") + """
SELECT item, count(*) AS lines, CAST(sum(qty) AS BIGINT) AS total FROM valid_items GROUP BY item
"""

MALFORMED_LINE_REPORT = _lines("/data/incoming/") + f"""
, parsed AS (SELECT path, {_FIELDS} AS f FROM lines)
SELECT path, count(*) AS lines, count(*) FILTER (WHERE len(f) < 2) AS too_few,
       count(*) FILTER (WHERE len(f) > 2) AS too_many
FROM parsed GROUP BY path
"""

FIELD_AUDIT_JOB = _lines("/data/incoming/") + f"""
, parsed AS (SELECT path, {_FIELDS} AS f FROM lines)
SELECT count(*) AS lines, count(*) FILTER (WHERE len(f) < 2) AS too_few,
       count(*) FILTER (WHERE len(f) > 2) AS too_many
FROM parsed
"""

_RECORD_VALUES = _lines("/data/records/") + f"""
, parsed AS (SELECT {_FIELDS} AS f FROM lines),
vals AS (SELECT DISTINCT CAST(f[1] AS BIGINT) AS n FROM parsed)
"""

DISTINCT_SORT_JOB = _RECORD_VALUES + """
SELECT n, CAST(CASE WHEN n <= 10 THEN 0 ELSE 1 END AS INTEGER) AS bucket FROM vals
"""

RANGE_BUCKET_COUNTS = _RECORD_VALUES + """
SELECT CAST(CASE WHEN n <= 10 THEN 0 WHEN n <= 1000 THEN 1 WHEN n <= 1000000 THEN 2 ELSE 3 END AS INTEGER)
         AS bucket,
       count(*) AS distinct_values, min(n) AS min_n, max(n) AS max_n
FROM vals GROUP BY 1
"""

LINE_PARITY_JOB = _lines("/data/records/") + """
SELECT CAST((line_no + 1) % 2 AS INTEGER) AS bucket,
       CASE WHEN line_no % 2 = 1 THEN 'odd' ELSE 'even' END AS label,
       CAST(sum(CAST(line AS INTEGER)) AS BIGINT) AS total
FROM lines GROUP BY 1, 2
"""

FILE_LINE_STATS = r"""
WITH files AS (
    SELECT path, string_agg(data, '' ORDER BY block_no) AS text FROM file_blocks
    WHERE NOT regexp_matches(path, '/[_.][^/]*$') GROUP BY path
),
split AS (
    SELECT path, text, regexp_split_to_array(text, '\r\n|\r|\n') AS parts,
           regexp_matches(text, '(\r\n|\r|\n)$') AS ends_with_terminator FROM files
),
arr AS (
    SELECT path, text, CASE WHEN text = '' THEN []::VARCHAR[]
                            WHEN ends_with_terminator THEN parts[1:len(parts) - 1]
                            ELSE parts END AS lines FROM split
)
SELECT path, CAST(octet_length(encode(text)) AS BIGINT) AS bytes, CAST(len(lines) AS BIGINT) AS lines,
       CAST(len(list_filter(lines, lambda x: x = '')) AS BIGINT) AS empty_lines,
       CAST(coalesce(list_max(list_transform(lines, lambda x: length(x))), 0) AS BIGINT) AS max_line_chars
FROM arr
"""

DIRECTORY_LISTING_JOB = """
SELECT regexp_extract(path, '[^/]*$') AS name, CAST(sum(octet_length(encode(data))) AS BIGINT) AS size
FROM file_blocks
WHERE starts_with(path, '/data/qty/') AND NOT contains(substr(path, 11), '/')
GROUP BY path
"""

FILE_REASSEMBLY = """
SELECT path, CAST(sum(octet_length(encode(data))) AS BIGINT) AS size, count(*) AS blocks
FROM file_blocks GROUP BY path
"""

WORD_COUNT_TABLE_JOB = _tokens("/data/wc/") + """
SELECT word AS row_key, 'content' AS family, 'count' AS qualifier, CAST(count(*) AS VARCHAR) AS value
FROM tokens GROUP BY word
"""

WORD_COUNT_TABLE_REFRESH = _tokens("/data/wc/") + """
SELECT word AS row_key, CAST(count(*) AS VARCHAR) AS value FROM tokens GROUP BY word
"""

WORD_COUNT_LOOKUP = _tokens("/data/wc/") + """
, counts AS (SELECT word, count(*) AS cnt FROM tokens GROUP BY word),
top AS (SELECT word FROM counts ORDER BY cnt DESC, word ASC LIMIT 10),
asked AS (SELECT word FROM top UNION SELECT upper(word) FROM top UNION SELECT 'no-such-word')
SELECT c.word, CAST(c.cnt AS VARCHAR) AS count FROM counts c WHERE c.word IN (SELECT word FROM asked)
"""

PIPE_MAP_REDUCE = _items("/data/qty/") + """
SELECT item AS key, CAST(sum(qty) AS VARCHAR) AS value FROM valid_items GROUP BY item
"""

BLOCK_AUDIT = """
SELECT path, count(*) AS blocks, min(block_no) AS first_block, max(block_no) AS last_block,
       max(block_no) - min(block_no) + 1 - count(*) AS gaps,
       CAST(sum(octet_length(encode(data))) AS BIGINT) AS bytes,
       count(DISTINCT landed_at) AS arrivals, min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM file_blocks GROUP BY path
"""

TEXT_SCAN = "WITH " + _files("/data/wc/") + r""",
pieces AS (
    SELECT path, regexp_extract_all(text, '[^\r\n]*(\r\n|\r|\n)|[^\r\n]+$') AS l FROM files
),
numbered AS (
    SELECT path, l, generate_subscripts(l, 1) AS i FROM pieces
)
SELECT path,
       CAST(coalesce(list_sum(list_transform(l[1:i - 1], lambda x: octet_length(encode(x)))), 0) AS BIGINT)
         AS "offset",
       regexp_replace(l[i], '(\r\n|\r|\n)$', '') AS line
FROM numbered
"""


# A line end or token counts for the block that holds its first character: what
# the text up to the end of a block holds, less what the text before it held.
BLOCK_INDEX = r"""
WITH texts AS (
    SELECT path, block_no, data,
           string_agg(data, '') OVER (PARTITION BY path ORDER BY block_no) AS upto
    FROM file_blocks
),
sums AS (
    SELECT path, block_no, strlen(data) AS bytes, strlen(upto) AS b,
           len(regexp_extract_all(upto, '\r\n|\r|\n')) AS l, len(regexp_extract_all(upto, '[^ \t\n\r\f]+')) AS t
    FROM texts
)
SELECT path, block_no, bytes, l - lag(l, 1, 0) OVER w AS line_ends, t - lag(t, 1, 0) OVER w AS tokens,
       b - bytes AS bytes_before, lag(l, 1, 0) OVER w AS line_ends_before, lag(t, 1, 0) OVER w AS tokens_before
FROM sums WINDOW w AS (PARTITION BY path ORDER BY block_no)
"""

# Each token with the next one of its line.
WORD_PAIRS_JOB = _lines("/data/wc/") + r"""
, words AS (SELECT list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS w FROM lines),
pairs AS (SELECT unnest(w[1:len(w) - 1]) AS word, unnest(w[2:]) AS next_word FROM words WHERE len(w) > 1),
counts AS (SELECT word, next_word, count(*) AS cnt FROM pairs GROUP BY word, next_word)
SELECT word, next_word, cnt, cnt / sum(cnt) OVER (PARTITION BY word) AS share FROM counts
"""

TF_IDF_JOB = _tokens("/data/wc/") + """
, counts AS (SELECT path, word, count(*) AS tf FROM tokens GROUP BY path, word)
SELECT path, word, tf, count(*) OVER (PARTITION BY word) AS df,
       tf * ln((SELECT count(DISTINCT path) FROM tokens) / count(*) OVER (PARTITION BY word)) AS score
FROM counts
"""

ITEM_LEDGER_JOB = (
    "WITH clean AS (" + _items("/data/qty/") + "SELECT item, CAST(sum(qty) AS BIGINT) AS clean_total FROM valid_items GROUP BY item), "
    "incoming AS (" + _items("/data/incoming/") + "SELECT item, CAST(sum(qty) AS BIGINT) AS incoming_total FROM valid_items GROUP BY item) "
    "SELECT item, clean_total, incoming_total, dept, unit_price FROM clean FULL JOIN incoming USING (item) "
    "FULL JOIN (SELECT item, max(dept) AS dept, max(unit_price) AS unit_price FROM goods GROUP BY item) USING (item)"
)

# Recounts all files after every day, and keeps what differs from the day before.
STREAM_WORD_COUNT_SNAPSHOTS = r"""
WITH blocks AS (
    SELECT path, block_no, data, CAST(landed_at AS DATE) AS landed FROM file_blocks
    WHERE starts_with(path, '/data/wc/') AND NOT contains(substr(path, 10), '/') AND NOT regexp_matches(path, '/[_.][^/]*$')
),
days AS (SELECT landed AS day, row_number() OVER (ORDER BY landed) AS n FROM blocks GROUP BY landed),
texts AS (
    SELECT n, path, string_agg(data, '' ORDER BY block_no) AS text FROM days JOIN blocks ON landed <= day GROUP BY n, path
),
tokens AS (SELECT n, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM texts),
counts AS (SELECT n, word, count(*) AS cnt FROM tokens WHERE word <> '' GROUP BY n, word),
sides AS (SELECT n, word, cnt, 0 AS before FROM counts UNION ALL SELECT n + 1, word, 0, cnt FROM counts)
SELECT day, word, CAST(sum(cnt) AS BIGINT) AS cnt FROM sides JOIN days USING (n)
GROUP BY day, word HAVING sum(cnt) <> sum(before)
"""

TEXT_INDEX_JOB = _lines("/data/wc/") + r"""
, words AS (SELECT path, line_no, list_filter(regexp_split_to_array(line, '[ \t\n\r\f]+'), lambda x: x <> '') AS w FROM lines),
placed AS (SELECT path, line_no, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM words)
SELECT word, path, row_number() OVER (PARTITION BY path ORDER BY line_no, i) AS position, CAST(line_no AS BIGINT) AS line_no
FROM placed
"""

WORD_COUNT_TABLE_GROWTH = r"""
WITH log AS (SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS month FROM file_blocks WHERE path = '/data/wc/service-main.log'),
texts AS (
    SELECT m.month, string_agg(data, '' ORDER BY block_no) AS text
    FROM (SELECT DISTINCT month FROM log) m JOIN log ON log.month <= m.month GROUP BY m.month
),
words AS (SELECT month, unnest(regexp_split_to_array(text, '[ \t\n\r\f]+')) AS word FROM texts)
SELECT month, word AS row_key, CAST(count(*) AS VARCHAR) AS value FROM words WHERE word <> '' GROUP BY month, word
"""
