"""Reading the raw dumps, turning them into typed tables, and writing results."""
