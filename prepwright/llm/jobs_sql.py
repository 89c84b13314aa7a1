"""DuckDB reference queries for the corpus jobs with exact results. Input tables must have unique ids."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_REACHABLE_CTE = """
    reachable(node, root) AS (
        SELECT one, other FROM links WHERE other < one
        UNION
        SELECT links.one, root FROM links JOIN reachable ON links.other = node WHERE root < links.one
    ),
    roots AS (SELECT node, min(root) AS root FROM reachable GROUP BY node)
"""

REPEATED_WINDOW_REMOVAL = f"""
WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n_words
    FROM (SELECT doc_id, {_WORDS.format(text="text")} AS list FROM documents)
),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS sequence
    FROM words
),
judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY sequence ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS is_removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
{_REACHABLE_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    coalesce(root, vec_id) AS component_id, root IS NULL AS kept
FROM embeddings LEFT JOIN roots ON vec_id = node
"""

SHINGLE_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, sign(len(words)))),
        lambda start: array_to_string(words[start + 1:start + 5], ' ')
    )) AS shingles
    FROM (SELECT doc_id, {_WORDS.format(text=_LOWER_CASE)} AS words FROM documents)
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    WHERE a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
{_REACHABLE_CTE}
SELECT doc_id, len(shingles) AS n_shingles, coalesce(root, doc_id) AS component_id
FROM sets LEFT JOIN roots ON doc_id = node
"""

STRONGEST_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWER_CASE}, '[.,;:!?\x0A-\x0D]')) piece
          FROM documents)
),
spans AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS first FROM pieces),
counts AS MATERIALIZED (
    SELECT lang, words[first:first + size - 1] AS phrase, count(*) AS f
    FROM spans, range(1, 5) sizes(size) WHERE first + size - 1 <= len(words) GROUP BY ALL
),
candidates AS (SELECT lang, phrase, f AS a FROM counts WHERE len(phrase) > 1 AND f >= 30),
cuts AS (SELECT *, unnest(range(1, len(phrase))) AS k FROM candidates),
scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS words, a, heads.f AS l, tails.f AS r,
        (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM cuts c
    JOIN counts heads ON heads.lang = c.lang AND heads.phrase = c.phrase[:k]
    JOIN counts tails ON tails.lang = c.lang AND tails.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, words) AS rank,
    words AS phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
WHERE NOT EXISTS (
    FROM scored longer
    WHERE longer.lang = scored.lang AND longer.words != scored.words AND 100 * longer.a >= 80 * scored.a
        AND contains(' ' || longer.words || ' ', ' ' || scored.words || ' ')
)
QUALIFY rank <= 2000
"""

SOURCE_DIVERGENCES = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_LOWER_CASE}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS MATERIALIZED (SELECT doc, lang, source, unnest(terms) AS term FROM docs),
kept AS (SELECT lang, term, count(*)::HUGEINT AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
grid AS (
    SELECT lang, source, term, kept.n AS lang_n, coalesce(own.n, 0)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) own USING (lang, source, term)
),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER own AS p,
        1 + 1000000000 * (lang_n + 2) // sum(lang_n + 2) OVER own AS q
    FROM grid WINDOW own AS (PARTITION BY lang, source)
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN distances USING (lang, source, item) WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
