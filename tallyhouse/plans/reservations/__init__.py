"""Named queries over pools, tickets, requests and the audit log."""
