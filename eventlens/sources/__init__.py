"""Reading the raw tables and writing what the jobs publish."""
