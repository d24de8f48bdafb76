"""Writers: named single files, timestamped snapshots, partitioned CSV, folders, JSON export."""
