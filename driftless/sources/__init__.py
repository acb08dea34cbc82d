"""Table sources and destinations: catalogs, folders, databases and text files."""
