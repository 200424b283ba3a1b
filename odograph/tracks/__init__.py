"""Trajectory analyses that need no diary labels: summaries, cleaning, sessions, stay points and encounters."""
