"""Jobs that write to the warehouse: register loads, mobile and broadband loads, and repairs."""
