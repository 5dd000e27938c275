"""DuckDB equivalents of the queries in `queries` that can be expressed in SQL."""

SIMILAR_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_dot_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 20 = 0)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20"""

_ASCII_LOWER = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""

SOURCE_DIVERGENCES = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
found AS (SELECT row_no, lang, source, unnest(terms) AS term FROM docs),
kept AS (
    SELECT lang, term, count(*) AS n FROM found GROUP BY ALL HAVING count(DISTINCT row_no) >= 10),
in_language AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang) AS p
    FROM kept),
sources AS (SELECT DISTINCT lang, source FROM docs),
counted AS (
    SELECT lang, source, term, count(row_no) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN found USING (lang, source, term) GROUP BY ALL),
in_source AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counted),
pairs AS (
    SELECT a.lang, a.source, b.source AS item,
           sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
    FROM in_source a JOIN in_source b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources others(lang, item) USING (lang)
        LEFT JOIN pairs USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (a.p - b.p) * (a.p - b.p) // (a.p + b.p)
    FROM in_source a JOIN in_language b USING (lang, term) WHERE a.n > 0 AND a.p > b.p)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10"""
