WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY candidate_name ORDER BY score DESC, sk_id_curr) - 1 AS i,
        count(*) OVER (PARTITION BY candidate_name) AS n,
        sum(label) OVER (PARTITION BY candidate_name) AS events
    FROM ${evaluation/scored_rows}
),
bins AS (
    SELECT
        candidate_name,
        n,
        events,
        if(n = 1, 1, greatest(1, ceil(i * least(10, n) / (n - 1))))::INT AS bin,
        count(*) AS population_count,
        sum(label)::BIGINT AS event_count
    FROM ranked
    GROUP BY ALL
)
SELECT
    * EXCLUDE (n, events),
    event_count / population_count AS event_rate,
    if(events = 0, 0, event_rate / (events / n)) AS lift,
    sum(population_count) OVER so_far / n AS cumulative_population_share,
    if(events = 0, 0, sum(event_count) OVER so_far / events) AS cumulative_event_share
FROM bins
WINDOW so_far AS (PARTITION BY candidate_name ORDER BY bin)
