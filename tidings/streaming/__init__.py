"""Continuous forms of the jobs (Structured Streaming).

Every query keeps its progress -- and, where it has any, its state -- in a
checkpoint under the shared folder, so a stopped query resumes where it
stopped. Outputs written per micro-batch go to one folder per batch id and are
overwritten when a batch is retried, so a restart neither loses nor repeats
rows.
"""
