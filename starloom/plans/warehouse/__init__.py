"""The review star schema: full and incremental loads, merges, history and audits."""
