WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT
            coalesce(lang, 'und') AS lang,
            unnest(regexp_split_to_array(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
            )) AS piece
        FROM documents
    )
),
totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang
),
counts AS (
    SELECT lang, size, phrase, count(*) AS f
    FROM (
        SELECT
            lang, size,
            unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces)
    )
    GROUP BY ALL
    HAVING f >= 10
),
cuts AS (
    SELECT
        lang, size, phrase, f AS a, k,
        array_to_string(string_split(phrase, ' ')[:k], ' ') AS first_part,
        array_to_string(string_split(phrase, ' ')[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, size)) AS k FROM counts)
),
contained AS (
    SELECT lang, unnest([first_part, rest]) AS part, a AS longer FROM cuts
),
scored AS (
    SELECT
        cuts.lang, cuts.phrase, a, lefts.f AS l, rights.f AS r,
        ((1000000::HUGEINT * a * a) // (lefts.f::HUGEINT * rights.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS lefts ON lefts.lang = cuts.lang AND lefts.phrase = first_part
    JOIN counts AS rights ON rights.lang = cuts.lang AND rights.phrase = rest
    ANTI JOIN contained ON contained.lang = cuts.lang AND part = cuts.phrase AND 100 * longer >= 50 * a
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM scored
JOIN totals USING (lang)
QUALIFY rank <= 2000
