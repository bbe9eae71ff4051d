"""End-to-end batch jobs that build the dashboard tables from raw source pages and files."""
