"""Job postings, applications and offers."""
