"""Storage shared by all executors: scratch space and versioned outputs."""
