"""Report plans: QC, composition, sequences, audits and trends."""
