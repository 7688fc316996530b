"""End-to-end jobs. Each validates its inputs, writes its tables to `output_dir` and returns its report.

Jobs are idempotent: a rerun, even after an interruption, produces the same tables as a single clean
run. If `output_dir` is not set, a job writes to a new directory under `spark.checkpoint.dir`.
"""
