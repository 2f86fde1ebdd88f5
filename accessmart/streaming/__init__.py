"""Incremental jobs. Each run processes the data that arrived since the previous run, then stops.

No watermarks are used: data may arrive years late and must still be included.
"""
