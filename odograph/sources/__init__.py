"""Reading and cleaning the inputs: Parquet tables, and archives of GPS logs and travel diaries."""
