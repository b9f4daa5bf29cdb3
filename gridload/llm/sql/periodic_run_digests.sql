-- A run of twelve words or more matches itself, one period on, for at least six. So equal windows
-- of six words are paired, and successive pairs at the same distance make a stretch.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS listed
    FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(listed))) AS place, unnest(listed) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS spelling
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 5 FOLLOWING)
    QUALIFY count(*) OVER ahead = 6
), pairs AS (
    SELECT doc_id, one.place, other.place - one.place AS period,
           one.place - row_number() OVER (PARTITION BY doc_id, period ORDER BY one.place) AS stretch
    FROM windows one JOIN windows other USING (doc_id, spelling)
    WHERE one.place < other.place
), stretches AS (
    SELECT doc_id, period, min(place) AS start, count(*) + 5 + period AS length
    FROM pairs GROUP BY doc_id, period, stretch
), runs AS (
    SELECT doc_id, start, length, min(period) AS period
    FROM stretches WHERE length >= greatest(12, 2 * period) GROUP BY ALL
), summaries AS (
    SELECT doc_id, count(*) AS n_runs, first(runs ORDER BY length DESC, start, period) AS longest,
           string_agg(concat_ws(',', start, length, period) || chr(10), '' ORDER BY start, period)
               AS lines
    FROM runs GROUP BY doc_id
), dropped AS (
    SELECT doc_id, unnest(range(start + period, start + length)) AS place FROM runs
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS collapsed
    FROM words ANTI JOIN dropped USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_runs, 0) AS n_runs, longest.start, longest.length, longest.period,
       1000 * longest.length // longest.period AS exponent_milli,
       sha256(coalesce(lines, '')) AS runs_sha256,
       sha256(coalesce(collapsed, '')) AS collapsed_sha256,
       len(listed) AS n_words, len(listed) - coalesce(n_kept, 0) AS n_dropped
FROM texts LEFT JOIN summaries USING (doc_id) LEFT JOIN kept USING (doc_id)
