"""DuckDB SQL for the corpus queries that have exact results, using plain string comparison."""

from factorloom.llm.words import WORD_PATTERN

_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ITEMS = "(SELECT item_id AS doc_id, text FROM benchmark)"


def _word_ngrams_sql(
    text: str, ngram_size: int, pattern: str = WORD_PATTERN, table: str = "documents"
) -> str:
    """Build a query that returns one row per word.

    Each row has the word's 1-based position (``place``), the document's word count (``n``) and the
    n-gram starting at that word (``run``).
    """
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER text" for offset in range(ngram_size)
    )
    return f"""
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n,
           concat_ws(' ', {lead_exprs}) AS run
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place
          FROM (SELECT doc_id, regexp_extract_all({text}, '{pattern}') AS words
                FROM {table}))
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    """


EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW copies AS (PARTITION BY lowered)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, run FROM ({_word_ngrams_sql(_LOWERED, 4)}) WHERE place <= greatest(n - 3, 1)),
sizes AS (
    SELECT doc_id, count(run) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles AS a JOIN shingles AS b USING (run) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared
    JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one))
SELECT doc_id, n_shingles, min(one) AS component_id, doc_id = min(one) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_PASSAGES = f"""
WITH windows AS (
    SELECT doc_id, place, word,
           place <= n - 19 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
               AS repeats
    FROM ({_word_ngrams_sql(_TEXT, 20)})),
marked AS (
    SELECT *,
           bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM windows)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH words AS MATERIALIZED ({_word_ngrams_sql(_LOWERED, 10, _TERM)}),
windows AS MATERIALIZED (
    SELECT doc_id AS item_id, run, least(n, 10) AS width
    FROM ({_word_ngrams_sql(_LOWERED, 10, _TERM, _ITEMS)}) WHERE place <= greatest(n - 9, 1)),
found AS MATERIALIZED (
    SELECT doc_id, item_id, place, width FROM words JOIN windows USING (run) WHERE width = 10
    UNION ALL
    SELECT doc_id, item_id, place, width FROM words
    JOIN windows ON width < 10 AND word = split_part(windows.run, ' ', 1)
                AND starts_with(words.run || ' ', windows.run || ' ')),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list(DISTINCT item_id::VARCHAR) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM found)
    GROUP BY doc_id)
SELECT doc_id, len(regexp_extract_all({_LOWERED}, '{_TERM}')) AS n_words,
       coalesce(hit_words, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(list_sort(items), ','), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM documents LEFT JOIN hits USING (doc_id)
"""

BENCHMARK_SEARCH = f"""
WITH uses AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all({_LOWERED}, '{_TERM}')) AS term FROM documents)
    GROUP BY ALL),
lengths AS MATERIALIZED (
    SELECT doc_id, 50 + 50 * sum(tf) * count(*) OVER () // sum(sum(tf)) OVER () AS m
    FROM uses GROUP BY doc_id),
weights AS (
    SELECT term,
           floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1))) AS w
    FROM uses GROUP BY term),
asked AS (
    SELECT DISTINCT item_id, unnest(regexp_extract_all({_LOWERED}, '{_TERM}')) AS term
    FROM benchmark),
scores AS (
    SELECT item_id, doc_id,
           sum(w::BIGINT * (1000000000 * tf // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN uses USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
