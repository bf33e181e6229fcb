WITH scored AS (
    SELECT
        sk_id_curr,
        target AS actual_label,
        oof_pred_leafwise_tuned_none AS predicted_probability,
        (predicted_probability >= 0.5)::INT AS predicted_label,
        abs(predicted_probability - 0.5) AS distance_to_threshold
    FROM stored_predictions
    WHERE predicted_probability BETWEEN 0 AND 1
),
confident AS (
    SELECT
        *,
        if(actual_label = predicted_label, 'true', 'false') || if(predicted_label = 1, '_positive', '_negative')
            AS cohort_name,
        row_number() OVER (
            PARTITION BY actual_label, predicted_label
            ORDER BY if(predicted_label = 1, -predicted_probability, predicted_probability), sk_id_curr
        ) AS selection_rank
    FROM scored
    WHERE actual_label IN (0, 1)
    QUALIFY selection_rank <= 3
),
borderline AS (
    SELECT *, 'borderline_threshold', row_number() OVER (ORDER BY distance_to_threshold, sk_id_curr) AS place
    FROM scored ANTI JOIN confident USING (sk_id_curr)
    QUALIFY place <= 3
)
SELECT
    sk_id_curr, cohort_name, selection_rank::INT AS selection_rank,
    actual_label, predicted_label, predicted_probability, distance_to_threshold
FROM (FROM confident UNION ALL FROM borderline)
