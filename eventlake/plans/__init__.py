"""Jobs built from the operators: the incremental load and jobs over stored snapshots."""
