"""DuckDB reference queries that compute the expected results of the corpus jobs expressible in SQL."""

from gapsmith.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"

EXACT_COPY_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS compact
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY compact ORDER BY length(whole) DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY compact) AS group_size, doc_id = keep_id AS kept, sha256(compact) AS text_sha256
FROM texts
"""

NEAR_COPY_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, {_WORDS.format("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")} AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM texts WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

QUALITY_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS.format("whole")} AS w,
           [line FOR line IN string_split(whole, chr(10)) IF len({_WORDS.format("line")}) > 0] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS start, unnest([w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS words
    FROM texts
), repeated AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1), range(3) steps(step)
    GROUP BY ALL
), counts AS (
    SELECT doc_id, len(w) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           concat_ws(',',
               if(n_words < 50, 'too_short', NULL),
               if(100 * n_repeat_words > 50 * n_words, 'repeated_phrases', NULL),
               if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
               if(n_symbols * 10 > n_words, 'symbols', NULL),
               if(100 * len([x FOR x IN w IF lower(x) IN {sorted(STOP_WORDS)}]) < 6 * n_words, 'few_stop_words', NULL),
               if(10 * length(array_to_string(list_distinct(lines), '')) < 7 * length(array_to_string(lines, '')),
                  'repeated_lines', NULL),
               if(10 * len([x FOR x IN lines IF regexp_matches(x, '^\s*[-*•‣◦]\s')]) > 9 * len(lines),
                  'bullet_lines', NULL),
               if(10 * len([x FOR x IN lines IF regexp_matches(x, '(\.\.\.|…)[ \t\r]*$')]) > 3 * len(lines),
                  'ellipsis_lines', NULL)
           ) AS failed_rules
    FROM texts LEFT JOIN repeated USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AS kept, failed_rules
FROM counts
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, min(page_id) OVER (PARTITION BY payload) AS first_id,
           strlen(payload) >= 100 AND page_id > first_id AS is_revisit
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, first_id, NULL) AS refers_to
FROM payloads
"""
