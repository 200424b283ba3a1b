"""Odograph: travel analytics over GPS logs and travel diaries, on Spark."""
