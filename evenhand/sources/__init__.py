"""Read and write tables, CSV files and small metadata files on any Hadoop file system."""
