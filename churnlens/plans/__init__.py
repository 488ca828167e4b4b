"""Jobs over a data folder, written tables and report publication."""
