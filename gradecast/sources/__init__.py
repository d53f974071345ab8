"""I/O for student tables, CSV exports, result tables and shared scratch storage."""
