SELECT run_name, threshold, precision, recall, negatives - fp AS tn, fp, positives - tp AS fn, tp
FROM {precision_recall_curve} JOIN {roc_auc} USING (run_name)
WHERE positives > 0 AND 10 * tp >= 9 * positives
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY precision DESC, threshold) = 1
