"""Table-level transformations: cleansing, matching, metrics and audits."""
