"""DataFrame operators: cleaning, enrichment, snapshots, composition, trends, audits."""
