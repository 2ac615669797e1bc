WITH versions AS ({snapshot_versions})
SELECT * FROM ({winning_versions})
