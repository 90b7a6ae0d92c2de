WITH $subsets
SELECT application_train.* FROM application_train JOIN subsets USING (sk_id_curr) WHERE in_sample
