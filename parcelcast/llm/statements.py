"""DuckDB reference queries over ``documents`` for the exact parts of some jobs. Written for clarity, not scale."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

_WORD_ROWS_CTE = f"""
    worded AS (SELECT doc_id, coalesce(text, '') AS text, {_WORDS_SQL.format(text="text")} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)"""

_WINDOW_ROWS_CTE = """
    windows AS (
        SELECT *, if(count(*) OVER ahead = {width}, string_agg(word, ' ') OVER ahead, NULL) AS passage FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {width} - 1 FOLLOWING)
    )"""

REPEATED_PASSAGES_SQL = f"""
WITH {_WORD_ROWS_CTE}, {_WINDOW_ROWS_CTE.format(width=13)},
    judged AS (SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
    covered AS (SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes FROM judged)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_CASE_SQL)} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, unnest(words[2:]) AS following, len(words) AS n FROM worded),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, following) AS shingle
        FROM placed WHERE following IS NOT NULL OR n = 1
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
    links AS (
        SELECT a.doc_id AS here, b.doc_id AS there FROM sized a JOIN sized b USING (shingle)
        GROUP BY here, there, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
    ),
    reach AS (
        SELECT doc_id, doc_id AS here FROM documents UNION SELECT doc_id, there FROM reach JOIN links USING (here)
    )
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reach.doc_id) AS n_shingles,
    min(here) AS component_id, doc_id = component_id AS kept
FROM reach GROUP BY doc_id
"""

QUALITY_COUNTS_SQL = rf"""
WITH {_WORD_ROWS_CTE}, {_WINDOW_ROWS_CTE.format(width=5)},
    judged AS (SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS twice FROM windows),
    covered AS (FROM judged QUALIFY bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING)),
    lined AS (SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM worded)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    (SELECT count(*) FROM covered WHERE covered.doc_id = lined.doc_id) AS n_repeat_words
FROM lined
"""
