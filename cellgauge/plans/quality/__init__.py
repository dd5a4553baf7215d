"""Data quality jobs: completeness, timeliness, validity and issues masked by cleaning."""
