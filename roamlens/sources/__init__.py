"""Reading and writing tables, files and uploads."""
