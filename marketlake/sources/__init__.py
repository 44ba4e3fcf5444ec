"""I/O for landing directories, payloads, the data lake, warehouse tables and databases."""
