"""DataFrame-to-DataFrame operators over raw history, typed snapshots and schedules."""
