"""Load plans for the operational warehouse: staging, dimensions, facts and orchestration."""
