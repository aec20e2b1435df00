"""Web archives in the WARC format, with payload deduplication."""
