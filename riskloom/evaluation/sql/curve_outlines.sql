WITH points AS (SELECT *, tp + fp AS called FROM ${evaluation/score_points}),
curves AS (
    SELECT *, 'roc' AS curve, fp AS x_count, all_negatives AS x_total, tp / nullif(all_positives, 0) AS y FROM points
    UNION ALL
    SELECT *, 'precision_recall', tp, all_positives, tp / called FROM points
    UNION ALL
    SELECT *, 'gain', called, all_positives + all_negatives, tp / nullif(all_positives, 0) FROM points
),
located AS (SELECT *, least(x_count * 400 // x_total, 399)::INT AS pixel FROM curves WHERE x_total > 0 AND y NOT NULL)
SELECT candidate_name, curve, pixel, called, score AS threshold, x_count / x_total AS x, y
FROM located
WINDOW in_column AS (PARTITION BY candidate_name, curve, pixel)
QUALIFY row_number() OVER (in_column ORDER BY called) IN (1, count(*) OVER in_column)
    OR row_number() OVER (in_column ORDER BY y, called) IN (1, count(*) OVER in_column)
