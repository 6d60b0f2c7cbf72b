"""Report jobs: each is a pure function of ``Sources`` plus a job entry point."""
