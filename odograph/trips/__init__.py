"""Labelled trips: points matched to diary entries, their segments, and the reports built on them."""
