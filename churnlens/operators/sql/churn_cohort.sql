SELECT * FROM cohort
