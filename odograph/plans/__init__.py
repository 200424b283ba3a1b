"""End-to-end jobs that build CSV reports from an archive of logs and diaries."""
