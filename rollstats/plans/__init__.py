"""End-to-end jobs: batch jobs over stored tables, file-to-file jobs and
incremental table maintenance."""
