SELECT name[10:] AS candidate_name, sk_id_curr, fold, if(target = 1, 1, 0) AS label, score
FROM (UNPIVOT stored_predictions ON COLUMNS('^oof_pred_') INTO NAME name VALUE score)
WHERE score BETWEEN 0 AND 1
