"""SQL restatement (DuckDB dialect) of corpus reports, used to test them."""

# Each kept term of a language against every group of it, counted term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (SELECT id, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                              '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY lang, term HAVING count(DISTINCT id) >= 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
n AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
full_counts AS (SELECT g.lang, g.source, k.term, k.total, coalesce(n.n, 0)::HUGEINT AS n
                FROM groups g JOIN kept k USING (lang) LEFT JOIN n ON n.lang = g.lang AND n.source = g.source AND n.term = k.term),
shares AS (SELECT lang, source, term, n,
                  1 + (1000000000 * (n + 1)) // (sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p,
                  1 + (1000000000 * (total::HUGEINT + 1)) // (sum(total) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS q
           FROM full_counts),
pairs AS (SELECT a.lang, a.source, b.source AS item, sum(((a.p - b.p) * (a.p - b.p)) // b.p) AS value
          FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
every AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
          FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
          UNION ALL SELECT lang, source, 'term', term, ((p - q) * (p - q)) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM every QUALIFY part = 'pair' OR rank <= 200
"""

# All phrases of one to three words, joined from neighbouring words of a piece.
COLLOCATIONS_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS id, coalesce(lang, 'und') AS lang,
                     translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
pieces AS (SELECT lang, unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')) AS piece FROM docs),
lists AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
phrases AS (SELECT lang, unnest(list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]),
                                            list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2]))) AS phrase FROM lists),
f AS (SELECT lang, phrase, count(*)::HUGEINT AS n FROM phrases GROUP BY ALL HAVING count(*) >= 10),
totals AS (SELECT lang, sum(len(w)) AS n FROM lists GROUP BY lang),
p AS (SELECT *, string_split(phrase, ' ') AS w FROM f),
inside AS (SELECT lang, unnest([w[1] || ' ' || w[2], w[2] || ' ' || w[3]]) AS phrase, n FROM p WHERE len(w) = 3),
kept AS (SELECT p.* FROM p WHERE len(w) > 1 AND NOT EXISTS (
             SELECT 1 FROM inside i WHERE i.lang = p.lang AND i.phrase = p.phrase AND 100 * i.n >= 50 * p.n)),
cuts AS (SELECT lang, phrase, n AS a, k, array_to_string(w[1:k], ' ') AS first, array_to_string(w[k + 1:], ' ') AS rest
         FROM kept, (VALUES (1), (2)) v(k) WHERE k < len(w)),
scored AS (SELECT c.*, l.n AS l, r.n AS r, (1000000 * a * a) // (l.n * r.n) AS score
           FROM cuts c JOIN f l ON l.lang = c.lang AND l.phrase = first JOIN f r ON r.lang = c.lang AND r.phrase = rest
           QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
SELECT s.lang, CAST(row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, phrase) AS INTEGER) AS rank, phrase,
       CAST(a AS BIGINT) AS a, CAST(l AS BIGINT) AS l, CAST(r AS BIGINT) AS r, CAST(t.n AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM scored s JOIN totals t USING (lang) QUALIFY rank <= 2000
"""
