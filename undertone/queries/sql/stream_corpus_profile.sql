SELECT * FROM corpus_profile_job
