"""Jobs that load the data lake and the warehouse. All are safe to interrupt and rerun."""
