"""Reading input tables and files, and publishing output."""
