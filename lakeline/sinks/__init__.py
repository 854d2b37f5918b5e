"""Writers: landing zone, processed snapshots, the run log and exported query results."""
