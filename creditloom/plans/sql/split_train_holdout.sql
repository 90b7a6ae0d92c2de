WITH $subsets
SELECT sk_id_curr, target, subset FROM subsets
