"""Storage layer for CSV reports, stored tables and intermediate results in the shared directory."""
