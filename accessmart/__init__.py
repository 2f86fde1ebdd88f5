"""Load telecom subscription extracts into a warehouse on Spark, and report on them."""
