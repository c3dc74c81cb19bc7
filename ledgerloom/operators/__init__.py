"""Reusable DataFrame operators: latest-row selection, sequence neighbours, as-of lookups, graph labelling."""
