"""Composite jobs over a lake folder: bronze, silver and gold builds, the
full refresh, maintenance and the incremental silver merge."""
