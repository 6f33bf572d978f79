"""Reading catalog tables and writing results back to storage."""
