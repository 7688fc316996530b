"""Clean university and college timetables and compute workload and room occupancy metrics.

Both sources are normalized to *sessions*: rows with `session_date`, `start_ts`, `end_ts`, `seconds` and
a `line_no` that orders duplicates. Each metric is implemented once against this common schema.
"""
