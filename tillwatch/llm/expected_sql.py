"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

TEXTS_WITHOUT_BOILERPLATE = """
WITH numbered AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM numbered
), spread AS (
    SELECT bare, bare <> '' AND count(DISTINCT source) >= 10 AS is_cut FROM lines GROUP BY bare
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (WHERE is_cut) AS n_removed,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (WHERE NOT is_cut), '') AS text
    FROM lines JOIN spread USING (bare) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, {_WORDS.format(text=_LOWERCASE_TEXT)} AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda n: array_to_string(words[n:n + 3], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id,
    (SELECT count(*) FROM links WHERE one = sizes.doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, size
"""

REPEATED_PASSAGES = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 48)) AS start, unnest(list_transform(
        range(1, len(words) - 48), lambda n: md5(array_to_string(words[n:n + 49], ' '))
    )) AS passage
    FROM worded
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS number FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY number) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS number FROM worded)
    ANTI JOIN covered USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""
