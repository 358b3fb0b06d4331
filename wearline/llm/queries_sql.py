"""DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

from wearline.llm.quality import LINK_LABELS, NOTICES
from wearline.llm.queries import URL_RULES

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_LOWER_ASCII = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_ASCII.format("coalesce(text, '')")}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[start:start + 2], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 1, 2))) AS start FROM split WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT shared.doc_id, other, a.n = shared.n AND b.n = shared.n AS is_equal
    FROM shared JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other)
SELECT doc_id, n AS n_shingles, min(reached.other) AS component_id, coalesce(min(twin.other), doc_id) AS representative
FROM sizes JOIN reached USING (doc_id) LEFT JOIN (FROM links WHERE is_equal) twin USING (doc_id)
GROUP BY doc_id, n"""

LINE_RULE_VERDICTS = rf"""
WITH
split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, {_WORD_PATTERN})) AS lines
    FROM documents),
repeated AS (
    SELECT doc_id, start FROM (SELECT doc_id, words, unnest(range(1, len(words) - 1)) AS start FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[start], words[start + 1], words[start + 2]) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id),
judged AS (
    SELECT *, len(regexp_extract_all(line, '[|»›•·]')) + 1 AS n_items, CASE
        WHEN n_items >= 3 AND length(line) <= 30 * n_items
            OR regexp_full_match({_LOWER_ASCII.format("line")}, '\W*({"|".join(LINK_LABELS)})\W*') THEN 'navigation'
        WHEN length(line) <= 160 AND regexp_matches(lower(line), '{"|".join(NOTICES)}') THEN 'boilerplate'
        WHEN NOT regexp_matches(line, '[.!?…]["''”’)\]]*([\x20\x09-\x0D]|$)|[。！？।؟]')
            OR 10 * length(array_to_string(regexp_extract_all(line, '[#*$%&|<>]|[!?]{{2,}}'), '')) > length(line)
            THEN 'punctuation' END AS fault
    FROM (SELECT DISTINCT doc_id, unnest(lines) AS line FROM split)),
faults AS (
    SELECT doc_id, coalesce(sum(length(line)) FILTER (fault IS NULL), 0) AS good_chars,
           count(*) FILTER (fault = 'navigation') AS n_navigation_lines,
           count(*) FILTER (fault = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (fault = 'punctuation') AS n_punctuation_lines
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id),
measured AS (SELECT *, coalesce(1 - good_chars / nullif(length(array_to_string(lines, '')), 0), 0) AS lost_share
    FROM split JOIN faults USING (doc_id) LEFT JOIN covered USING (doc_id))
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND lost_share <= 0.5 AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share
FROM measured"""

LONGEST_MATCHING_RULES = f"""
WITH
rules(verdict, site, start) AS (VALUES {", ".join(map(str, URL_RULES))}),
parsed AS (
    SELECT page_id, {_LOWER_ASCII.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, site || start AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, start)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || start) DESC) = 1"""

INFILLING_DIGESTS = """
WITH
drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
           [('0x' || substring(sha256('1:' || doc_id), first, 8))::BIGINT FOR first IN [1, 9, 17, 25]] AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn),
parts AS (
    SELECT *, IF(form = 'plain', NULL, substring(text, 1, low)) AS head,
           IF(form = 'plain', NULL, substring(text, low + 1, high - low)) AS middle, substring(text, high + 1) AS tail
    FROM cut)
SELECT doc_id, n, form, length(head) AS prefix_chars, length(middle) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle ELSE text END)
           AS output_sha256,
       sha256(text) AS restored_sha256, strlen(head) AS prefix_bytes, strlen(middle) AS middle_bytes
FROM parts
"""
