"""I/O for input tables, report files, incremental tables and the shared working directory."""
