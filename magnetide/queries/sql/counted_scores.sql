SELECT run_name, storm = 1 AS storm, prob FROM holdout_scores WHERE storm IN (0, 1) AND prob BETWEEN 0 AND 1
