"""Structured Streaming jobs that incrementally update result tables as input files arrive.

Each run processes all new data and then stops; rerun it with the same `output_dir` to resume.
Corrections can arrive years late and must still be applied, so there are no watermarks and state grows
with the number of distinct keys.
"""
