"""The batch jobs: staging, facts and marts (``warehouse``), data tests,
ad-hoc reports, lake maintenance and message-history backfills."""
