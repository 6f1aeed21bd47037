"""Whole jobs: curation plans and the runnable jobs built on them."""
