"""DuckDB reference queries for the corpus jobs that have exact expected results."""

_WORDS_CTE = r"""
    numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents
    ),
    worded AS MATERIALIZED (
        SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM numbered
    )
"""

# The columns of quality_verdicts that do not depend on the fitted model.
BASE_QUALITY_COUNTS = rf"""
    WITH {_WORDS_CTE},
    windows AS (
        SELECT row_no, unnest(range(1, len(words) - 6)) AS first,
            unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS run
        FROM worded
    ),
    repeated AS (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1),
    covered AS (
        SELECT row_no, count(DISTINCT first + step) AS n FROM repeated, range(8) AS steps(step)
        GROUP BY row_no
    ),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM worded
    )
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM lined LEFT JOIN covered USING (row_no)
"""

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE {_WORDS_CTE},
    runs AS (
        SELECT row_no, unnest([words[i:i + 1] FOR i IN range(1, greatest(len(words), 2))]) AS run
        FROM worded WHERE len(words) > 0
    ),
    shingles AS MATERIALIZED (
        SELECT DISTINCT row_no, translate(
            array_to_string(run, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS shingle FROM runs
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY row_no) AS size FROM shingles),
    links AS MATERIALIZED (
        SELECT a.row_no AS one, b.row_no AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.row_no, b.row_no, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ),
    reached(row_no, id) AS (
        SELECT row_no, doc_id FROM numbered
        UNION SELECT other, id FROM reached JOIN links ON row_no = one
    ),
    named AS (SELECT row_no, min(id) AS component_id FROM reached GROUP BY row_no)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.row_no = named.row_no) AS n_shingles,
        component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
    FROM numbered JOIN named USING (row_no)
"""
