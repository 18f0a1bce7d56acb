WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS (
    SELECT lang, words[first : first + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS first
          FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces))
    GROUP BY ALL
),
totals AS (
    SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang
),
candidates AS (
    SELECT * FROM counts WHERE len(words) > 1 AND f >= 10
),
inner_pairs AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM candidates WHERE len(words) = 3
),
cuts AS (
    SELECT c.lang, c.words, c.f AS a, unnest(range(1, len(c.words))) AS k
    FROM candidates c
    ANTI JOIN inner_pairs i ON i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, heads.f AS l, tails.f AS r,
           (1000000::HUGEINT * a * a // (heads.f::HUGEINT * tails.f))::BIGINT AS score
    FROM cuts c
    JOIN counts heads ON heads.lang = c.lang AND heads.words = c.words[: k]
    JOIN counts tails ON tails.lang = c.lang AND tails.words = c.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored JOIN totals USING (lang)
QUALIFY rank <= 2000
