"""Writers: staged tables, CSV extracts, dated snapshots and versioned targets."""
