"""Bronze, silver and gold stages, job orchestration, and table maintenance."""
