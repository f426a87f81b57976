"""Storage layer for warehouse tables and backups on any Hadoop-compatible file system."""
