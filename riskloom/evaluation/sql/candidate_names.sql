SELECT column_name[10:] AS candidate_name
FROM (DESCRIBE stored_predictions)
WHERE starts_with(column_name, 'oof_pred_')
