"""Multi-table jobs: star-schema load, snapshots, replication, incremental merges."""
