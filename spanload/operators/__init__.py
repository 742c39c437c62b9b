"""Set-based operators on DataFrames: shaping rows for a target, keyed table
maintenance, audits and reconciliation."""
