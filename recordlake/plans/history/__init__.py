"""Customer history: versioning, change tracking and conflict detection."""
