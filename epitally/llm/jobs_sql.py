"""Reference DuckDB SQL queries for validating the deduplication jobs on small tables."""

EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DEDUP_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
), reachable(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT r.doc_id, links.other_id FROM reachable r JOIN links ON r.other_id = links.doc_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS contents FROM documents
), lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_distinct(regexp_extract_all(lower(content), '[^\x20\x09-\x0D]+')) AS words
    FROM (SELECT doc_id, unnest(contents) AS content, unnest(range(len(contents))) AS line_no
          FROM split)
), members AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), repeats AS (
    SELECT DISTINCT later.place
    FROM members later JOIN members earlier
      ON later.word = earlier.word AND earlier.place < later.place
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 10 * count(*) >= 8 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT *, place IN (FROM repeats) AS removed FROM lines
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (removed) AS n_removed,
       coalesce(string_agg(line_no, ',' ORDER BY line_no) FILTER (removed), '') AS removed_lines,
       coalesce(string_agg(content, chr(10) ORDER BY line_no) FILTER (NOT removed), '') AS text
FROM judged
GROUP BY doc_id
"""
