"""Jobs (``snapfold.plans.jobs``) and per-query entry functions of ``(spark, folder)``."""
