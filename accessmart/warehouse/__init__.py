"""The dimensional warehouse: its tables, views, audit log and quarantine."""
