"""Multi-step jobs that write: load, gated publish, exports, refreshes and upserts."""
