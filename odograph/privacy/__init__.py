"""Data privacy: user erasure requests, masked data releases and re-identification risk."""
