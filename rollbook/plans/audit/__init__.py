"""Reports on the audit trail."""
