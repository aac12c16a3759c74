-- For sources that are plain host names.
WITH texts AS (
    SELECT doc_id, nullif(lower(source), '') AS host, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, place,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS content
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY place >= 8
),
repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(8) AS r(back)
    GROUP BY doc_id
),
counted AS (
    SELECT doc_id, host, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        base_failed OR 100 * n_dup_lines > 30 * len(lines) OR 10 * n_symbols > n_words
            OR word_chars NOT BETWEEN 2 * n_words AND 12 * n_words AS failed
    FROM texts LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count_if(failed)::DOUBLE AS k,
        sum(count_if(failed)) OVER () / sum(count(*)) OVER () AS p
    FROM counted WHERE host IS NOT NULL GROUP BY host
),
prior AS (
    SELECT sum(n * (k / n - p) ** 2) - p * (1 - p) * (count(*) - 1) AS excess,
        p * (1 - p) * (sum(n) - sum(n * n) / sum(n) - count(*) + 1) AS most,
        if(least(excess, most) < 1e-9, 1000, least(greatest(most / excess - 1, 5), 1000)) AS strength
    FROM hosts GROUP BY p
),
rates AS (SELECT host, k / n AS observed, round((k + p * strength) / (n + strength), 6) AS shrunk FROM hosts, prior)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT coalesce(least(observed, shrunk) > 0.5, false) AS kept,
    host, shrunk AS host_failure_rate
FROM counted LEFT JOIN rates USING (host)
